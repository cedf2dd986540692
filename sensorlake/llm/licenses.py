"""Recognise licence texts and notices by the digest of their normalised wording."""

from __future__ import annotations

import re
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_NO_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS,
WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""

#: Licence identifiers with whole texts: the short ones without title and copyright lines, the others as published.
KNOWN = [
    ("MIT", _MIT),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies.\n""" + _NO_WARRANTY),
    ("0BSD", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted.\n""" + _NO_WARRANTY),
    *[(file.name.removesuffix(".txt"), file.read_text("utf-8"))
      for file in sorted((files(__package__) / "license_texts").iterdir(), key=lambda file: file.name)],
]

#: British or older spellings, and what both sides are compared as.
SPELLINGS = [("licenc", "licens"), ("acknowledgement", "acknowledgment"), ("isation", "ization"), ("non infring", "noninfring"),
             ("sub licens", "sublicens"), ("copyright owner", "copyright holder"), ("https ", "http ")]

#: A line that says whose copyright it is: with a year, a sign, a field to fill in or a name.  Terms that are
#: wrapped before the word "copyright" are none.
COPYRIGHT = (r"(?m)^[^\p{L}\n]*(?:(?i:copyright|©|\(c\))[^\n]*\d{4}|(?i:copyright)\s*(?:©|\([cC]\)|[<\[{])|©"
             r"|(?i:copyright) +(?:by +|the +)?(?!(?i:holder|owner|notice|licen|law|right|interest|statement|disclaimer|treat|act\b|and\b|or\b))\p{Lu})"
             r"[^\n]*$")
#: Where terms name the holder, any name will do.
HOLDER = (r"\b(neither the names? of|software is provided by|in no event shall|as is and) (?:\S+ ){1,30}?"
          r"(may be used to endorse|as is|be liable|disclaims?)\b")

#: What other editions of a text say instead.
EDITIONS = [(r"51 Franklin St(?:reet)?, Fifth Floor, Boston,? MA\s+02110-1301,?\s+USA", "59 Temple Place, Suite 330, Boston, MA 02111-1307 USA"),
         ("GNU Lesser General", "GNU Library General"), ("<year>", "19yy"), ("and/or distribute", "and distribute"),
         ("permission notice shall", "permission notice (including the next paragraph) shall"), (r"(?m)^\s*\(?[a-z\d][.)]\s", "")]
#: Where parts begin that copies of a text often leave out.
ENDINGS = r"(?m)^\s*(?:END OF TERMS AND CONDITIONS|(?:APPENDIX: |Appendix: |ADDENDUM: )?How to (?:apply|Apply|use)|For more information, please|Exhibit A - )"

_GNU = r"(?: as published by the free software foundation)?(?: either)?"


def _version(number: str) -> str:
    return rf"(?: public)?(?: license)?{_GNU} ?(?:version |v ?)?{number}(?: 0)?(?! \d)"


#: How notices name each licence, in normalised wording.
NAMES = {
    "MIT": "(?:mit|expat)", "ISC": "isc", "0BSD": "(?:0bsd|zero clause bsd)", "Zlib": "zlib", "Unlicense": "unlicense",
    "BSL-1.0": "(?:boost software license|bsl 1 0)", "CC0-1.0": "(?:cc0|cc zero|creative commons zero)",
    "BSD-2-Clause": "(?:bsd 2 clause|2 clause bsd|two clause bsd|simplified bsd)",
    "BSD-3-Clause": "(?:bsd 3 clause|3 clause bsd|three clause bsd|new bsd|modified bsd|revised bsd)",
    "Apache-2.0": "(?:apache software|apache)" + _version("2"),
    **{f"MPL-{v}": "(?:mozilla|mpl)" + _version(n) for v, n in (("1.1", "1 1"), ("2.0", "2"))},
    **{f"GPL-{v}.0": "(?:gnu )?(?:general|gpl)" + _version(v) for v in "123"},
    **{f"LGPL-{v}": "(?:gnu )?(?:(?:lesser|library) general|lgpl)" + _version(n) for v, n in (("2.0", "2"), ("2.1", "2 1"), ("3.0", "3"))},
    "AGPL-3.0": "(?:gnu )?(?:affero general|agpl)" + _version("3"),
    **{f"GFDL-{v}": "(?:gnu )?(?:free documentation|gfdl|fdl)" + _version(n) for v, n in (("1.2", "1 2"), ("1.3", "1 3"))},
    **{f"CC-{kind}-{v}.0": rf"(?:cc|creative commons) {name}(?: license)? (?:version |v)?{v} 0" for v in "1234" for kind, name in {
        "BY": "(?:by|attribution)", "BY-SA": "(?:by|attribution) (?:sa|share ?alike)", "BY-ND": "(?:by|attribution) (?:nd|no ?deriv\\w*)",
        "BY-NC": "(?:by|attribution) (?:nc|non ?commercial)", "BY-NC-SA": "(?:by|attribution) (?:nc|non ?commercial) (?:sa|share ?alike)",
        "BY-NC-ND": "(?:by|attribution) (?:nc|non ?commercial) (?:nd|no ?deriv\\w*)"}.items()},
}
#: What comes before the name; the name may also be the second of two to choose from.
NOTICE = (r"\b(?:licens\w*|released|distributed|available|published|provided|shared|covered|modify it|identifier)(?: under| by)?"
          r"(?: either)?(?: of)?(?: the| an?)?(?: terms(?: and conditions)? of)?(?: the| an?)?(?:(?: \S+){1,6} or(?: the)?)? ")
#: A notice needs a word of each kind; texts without them are not normalised to look for one.
HINTS = [r"(?i)licen[cs]|released|distributed|available|published|provided|shared|covered|modify|identifier",
         r"(?i)(?<![\p{L}\p{N}])(?:mit|isc|cc|cc0)(?![\p{L}\p{N}])|expat|zlib|unlicen[cs]e|boost|bsl|creative|apache|mozilla|mpl|general|free doc|bsd|gpl|fdl"]


def worded(text: Column) -> Column:
    """Lower case, signs and white space as single spaces, one spelling."""
    out = F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))
    for found, common in SPELLINGS:
        out = F.replace(out, F.lit(found), F.lit(common))
    return out


def normalised(text: Column) -> Column:
    """Wording alone, without copyright lines."""
    return worded(F.regexp_replace(F.coalesce(text, F.lit("")), COPYRIGHT, " "))


def digest(text: Column) -> Column:
    return F.sha2(normalised(text), 256)


def editions(text: str) -> set[str]:
    """The text as published, in the wording of other editions, and without its closing parts."""
    found = {text}
    for old, new in EDITIONS:
        found |= {re.sub(old, new, edition) for edition in found}
    return found | {edition[:end.start()] for edition in found for end in re.finditer(ENDINGS, edition)}


def terms_digest(wording: Column, openings: list[str]) -> Column:
    """Digest of normalised wording without what stands before the terms, whoever the holder is."""
    title = rf"\A.*?\b(?={'|'.join(openings)})"
    return F.sha2(F.regexp_replace(F.regexp_replace(wording, title, ""), HOLDER, "$1 $2"), 256)


def scan(docs: DataFrame, texts: list[tuple[str, str]] = KNOWN) -> DataFrame:
    """doc_id, digest of the whole normalised text, license (the known text it equals, else null), and
    notices: the licences that the text says it is under, sorted.

    A known text is found under any title, holder and list of contributors, however long.  One row for each row of ``docs``.  Null and empty texts
    have the digest of no words and no licence.
    """
    spark = docs.sparkSession
    rows = [(name, edition) for name, text in texts for edition in editions(text)]
    known = spark.createDataFrame(rows, "license string, text string").select("license", normalised(F.col("text")).alias("wording"))
    openings = sorted(r[0] for r in known.select(F.substring_index("wording", " ", 5)).distinct().collect())
    known = known.groupBy(terms_digest(F.col("wording"), openings).alias("terms")).agg(F.min("license").alias("license"))
    # A lambda's argument is worked out once for all names.
    named = F.transform(F.array(worded(F.col("text"))), lambda words: F.array_compact(F.array(
        *[F.when(words.rlike(NOTICE + name + r"\b"), F.lit(license)) for license, name in NAMES.items()])))[0]
    return docs.select("doc_id", "text", normalised(F.col("text")).alias("wording")) \
        .select("doc_id", F.sha2("wording", 256).alias("digest"), terms_digest(F.col("wording"), openings).alias("terms"),
                F.when(F.col("text").rlike(HINTS[0]) & F.col("text").rlike(HINTS[1]), F.array_sort(named)).otherwise(F.array().cast("array<string>")).alias("notices")) \
        .join(F.broadcast(known), "terms", "left").select("doc_id", "digest", "license", "notices")
