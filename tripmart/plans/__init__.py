"""Jobs: complete units of work over a folder of tables or a data lake root."""
