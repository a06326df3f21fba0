"""DataFrame operators: feed alignment, the revenue report and its companions."""
