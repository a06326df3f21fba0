"""Licences of texts, by digests of canonical wording.

Whole texts, and each of their lines as a text of its own, are brought to a canonical form: lower case, without
copyright lines, punctuation and word breaks, with one spelling for words that licences write in several ways. Its
digest is joined with the digests of known licence texts, standard headers and notices, which are made the same way.
The texts are the files of ``licence_texts``, named by SPDX name; ``__`` starts the name of another wording.

Null and empty texts have no licence. A licence that a text states twice is reported once. Repeated rows are
reported once as well.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators.broadcast import bounded_broadcast

KNOWN_TO_BROADCAST = 200_000

# Spellings that mean the same in licence texts, and the one that is kept.
SPELLINGS = {"licence": "license", "licenced": "licensed", "sublicence": "sublicense", "organisation": "organization", "favour": "favor", "programme": "program", "http": "https"}

TEXTS = Path(__file__).with_name("licence_texts")

# What notices and titles call a licence, by SPDX name.
NAMES = {
    "0BSD": ["BSD Zero Clause License", "Zero-Clause BSD"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "GNU AGPL v3", "AGPLv3"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache 2.0"],
    "Artistic-2.0": ["Artistic License 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License", "BSD 2-Clause \"Simplified\" License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License", "BSD 3-Clause \"New\" or \"Revised\" License"],
    "BSL-1.0": ["Boost Software License, Version 1.0", "Boost Software License 1.0"],
    "CC0-1.0": ["CC0 1.0", "CC0", "CC0 1.0 Universal"],
    "GFDL-1.3": ["GNU Free Documentation License, Version 1.3"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU General Public License v2.0", "GNU GPL v2", "GPLv2", "GPL v2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU General Public License v3.0", "GNU GPL v3", "GPLv3", "GPL v3"],
    "ISC": ["ISC License", "ISC License (ISC)"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1", "GNU LGPL v2.1", "LGPLv2.1", "LGPL v2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "GNU LGPL v3", "LGPLv3", "LGPL v3"],
    "MIT": ["MIT License", "MIT License (MIT)", "MIT"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "MPL 2.0"],
    "Unlicense": ["Unlicense"],
    "Zlib": ["zlib License"],
}
for _terms, _words in {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}.items():
    NAMES[f"CC-{_terms}-4.0"] = [f"CC {_terms} 4.0", f"Creative Commons {_words} 4.0 International License", f"Creative Commons {_words} 4.0 International"]
NOTICES = ["Licensed under", "Released under", "Distributed under", "Available under"] + [f"This {what} is {how} under" for what in ("work", "project", "software", "code", "library", "program", "file") for how in ("licensed", "released", "distributed")]

# Lines that name the holder of the rights, but not lines of a licence that happen to start with these words.
HOLDER = r"(?im)^[ \t#*/;-]*(?:copyright\b(?![ \t]*(?:[,.;)]|$|(?:holders?|owners?|notices?|licen[cs]es?|laws?|interests?|statements?|disclaimers?|treaty|and|or|to|in|on|is|as|for|permission)\b))|\(c\)(?![ \t]+\p{L}+[ \t]+(?-i:\p{Ll}))|©|all rights reserved\.?[ \t]*$).*$"
# Places where a licence names its holder, in wording without word breaks.
PARTIES = {"neitherthenames?of.{1,160}?northenamesof(?:its|their|other|any)*": "neitherthenameofholdernorthenamesof", "softwareisprovidedby.{1,160}?asis": "softwareisprovidedbyholderasis", "innoeventshall.{1,160}?beliable": "innoeventshallholderbeliable"}


def canonical(text: Column) -> Column:
    """Canonical wording of every line of a text, joined by line feeds; lines without wording are empty."""
    kept = F.regexp_replace(text, HOLDER, "")
    # Two spaces between words give every word its own pair, so that neighbours can both be replaced.
    plain = F.regexp_replace(F.lower(kept), r"[^\p{L}\p{N}\n]+", "  ")
    plain = F.concat(F.lit(" "), F.replace(plain, F.lit("\n"), F.lit(" \n ")), F.lit(" "))
    plain = F.regexp_replace(plain, r" v(?:er)?(?=[ \d])", " version")
    plain = F.regexp_replace(plain, r"(?<=\d ) 0 ", "")
    for other, usual in SPELLINGS.items():
        plain = F.replace(plain, F.lit(f" {other} "), F.lit(f" {usual} "))
    return F.replace(plain, F.lit(" "), F.lit(""))


def _whole(wording: str) -> Column:
    whole = F.replace(F.col(wording), F.lit("\n"), F.lit(""))
    for party, usual in PARTIES.items():
        whole = F.regexp_replace(whole, party, usual)
    return whole


def notices(spark: SparkSession) -> DataFrame:
    """(licence, text) of full texts with and without title and appendix, standard headers, and one-line notices."""
    known = [(licence, f"{notice} {the}{name}") for licence, names in NAMES.items() for name in [*names, licence] for notice in NOTICES for the in ("", "the ")]
    known += [(licence, f"SPDX-License-Identifier: {licence}{suffix}") for licence in NAMES for suffix in ("", "-only", "-or-later")]
    for file in sorted(TEXTS.glob("*.txt")):
        licence, text = file.stem.split("__")[0], file.read_text(encoding="utf-8")
        title, _, rest = text.partition("\n\n")
        body = rest if len(title) < 80 and "licen" in title.lower() else text
        titled = [f"{the}{name}\n{body}" for name in NAMES.get(licence, []) for the in ("", "The ")]
        for whole in [text, body, *titled]:
            terms, end, _ = whole.partition("END OF TERMS AND CONDITIONS")
            known += [(licence, whole)] + [(licence, terms), (licence, terms + end)] * bool(end)
    return spark.createDataFrame(known, "licence string, text string")


def find(documents: DataFrame, known: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, licence, whole_text) for every licence a text states; ``known`` has the columns licence and text."""
    wordings = known.select("licence", canonical(F.col("text")).alias("wording")).select("licence", _whole("wording").alias("part"))
    digests = wordings.where("part != ''").select("licence", F.sha2("part", 256).alias("digest")).distinct()
    texts = documents.select(F.col(id_column).alias("id"), canonical(F.col(text_column)).alias("wording"))
    lines = F.transform(F.array_distinct(F.split("wording", "\n")), lambda line: F.struct(line.alias("part"), F.lit(False).alias("whole")))
    whole = F.array(F.struct(_whole("wording").alias("part"), F.lit(True).alias("whole")))
    parts = texts.select("id", F.explode(F.concat(whole, lines)).alias("p")).select("id", "p.*").where("part != ''")
    hashed = parts.select("id", "whole", F.sha2("part", 256).alias("digest"))
    found = hashed.join(bounded_broadcast(digests, KNOWN_TO_BROADCAST), "digest")
    return found.groupBy("id", "licence").agg(F.max("whole").alias("whole_text")).withColumnRenamed("id", id_column)
