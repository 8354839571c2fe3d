"""Licence scans by canonical digest: whole texts looked up among known licences.

A text is brought to a canonical form that forgets case, punctuation, white
space, copyright lines, list marks and equivalent spellings.  Its digest is then
joined with the digests of known licences and notices; titles above a licence
don't count.  The same is done for each line of a document, so a one-line notice
is found in any text.
"""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

#: Licence texts, in files named by their SPDX identifiers.
TEXTS = Path(__file__).parent / "licences"

#: One-line notices by which works name their licence, with SPDX identifiers.
NOTICES = {
    "Released under the MIT License.": "MIT",
    "Licensed under the MIT License.": "MIT",
    "Released under the Apache License, Version 2.0.": "Apache-2.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0-only",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
    "Licensed under the Mozilla Public License, version 2.0.": "MPL-2.0",
    "Licensed under CC0 1.0.": "CC0-1.0",
    "Licensed under CC BY 4.0.": "CC-BY-4.0",
    "Licensed under CC BY-SA 4.0.": "CC-BY-SA-4.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Licensed under CC BY-ND 4.0.": "CC-BY-ND-4.0",
    "Licensed under CC BY-NC-SA 4.0.": "CC-BY-NC-SA-4.0",
    "Licensed under CC BY-NC-ND 4.0.": "CC-BY-NC-ND-4.0",
    "SPDX-License-Identifier: MIT": "MIT",
    "SPDX-License-Identifier: Apache-2.0": "Apache-2.0",
    "SPDX-License-Identifier: BSD-3-Clause": "BSD-3-Clause",
    "SPDX-License-Identifier: GPL-3.0-only": "GPL-3.0-only",
}

#: Lines that stand above a licence's text in some copies and not in others, also with "The" before them.
TITLES = [
    "License",
    "MIT License",
    "MIT License (MIT)",
    "MIT License (Expat)",
    "Expat License",
    "ISC License",
    "ISC License (ISC)",
    "ISC License (ISCL)",
    "BSD License",
    "BSD 2-Clause License",
    "BSD 2-Clause \"Simplified\" License",
    "2-Clause BSD License",
    "Simplified BSD License",
    "FreeBSD License",
    "BSD 3-Clause License",
    "BSD 3-Clause \"New\" or \"Revised\" License",
    "3-Clause BSD License",
    "New BSD License",
    "Revised BSD License",
    "Modified BSD License",
    "BSD Zero Clause License",
    "BSD 0-Clause License",
    "Zero-Clause BSD",
    "Zero-Clause BSD License",
    "Unlicense",
    "zlib License",
    "zlib/libpng License",
    "Apache License",
    "Apache License 2.0",
    "Apache License, Version 2.0",
    "Version 2.0, January 2004",
    "http://www.apache.org/licenses/",
    "GNU General Public License",
    "GNU Library General Public License",
    "GNU Lesser General Public License",
    "GNU Free Documentation License",
    "Version 1, February 1989",
    "Version 2, June 1991",
    "Version 2.1, February 1999",
    "Version 3, 29 June 2007",
    "Version 1.2, November 2002",
    "Version 1.3, 3 November 2008",
    "Mozilla Public License",
    "Mozilla Public License 2.0",
    "Mozilla Public License Version 1.1",
    "Mozilla Public License Version 2.0",
    "Version 1.1",
    "Version 2.0",
    "Creative Commons Legal Code",
    "CC0 1.0 Universal",
    "Artistic License",
]

#: After this line some licences tell how to apply them, which many copies leave out.
_LAST_TERM = "END OF TERMS AND CONDITIONS"
#: The Free Software Foundation's address, and those in older copies of its licences.
_ADDRESS = r"51 Franklin St(?:reet)?, Fifth Floor, Boston,? MA\s+02110-1301,?\s+USA"
_OLD_ADDRESSES = ["59 Temple Place, Suite 330, Boston, MA 02111-1307 USA", "675 Mass Ave, Cambridge, MA 02139, USA"]
#: Words of licences, and what other copies of the same licences have there.
_OTHER_WORDS = {"Lesser": "Library", "licenses/why-not-lgpl": "philosophy/why-not-lgpl", "and/or distribute": "and distribute"}

_COPYRIGHT_LINE = r"(?m)^[^\p{L}\p{N}\n]*(?:copyright\s*(?:\(c\)|©|[<\[(]?\s*(?:\d{4}|year|yyyy))|(?:\(c\)|©)\s*\d{4}|all rights reserved)[^\n]*"
_LIST_MARK = r"(?m)^[ \t]*(?:\d{1,2}[.)]|\(?[a-z][.)]|[*-])[ \t]+"
#: Letters that differ between spellings (licence, license; authorise, authorize; favour, favor).
_SPELLINGS = ("czu", "ss")
#: Words that licences use for one another.
_EQUAL_WORDS = {"&": " and ", "https": "http", "copyright owner": "copyright holder"}


def _title_lines() -> str:
    """A pattern for the titles at the start of a canonical text that goes on after them."""
    old, new = _SPELLINGS
    spelled = str.maketrans(old[: len(new)], new, old[len(new) :])
    the, *titles = (re.sub(r"[\W_]+", "", title.lower()).translate(spelled) for title in ["The", *TITLES])
    return rf"\A\n*(?:(?:{the})?(?:{'|'.join(titles)})\n+)+(?=[^\n])"


def canonical(text: Column) -> Column:
    """Canonical form of a text, its line breaks kept."""
    form = F.regexp_replace(F.regexp_replace(F.lower(text), _COPYRIGHT_LINE, ""), _LIST_MARK, "")
    for word, other in _EQUAL_WORDS.items():
        form = F.replace(form, F.lit(word), F.lit(other))
    return F.translate(F.regexp_replace(form, r"[^\p{L}\p{N}\n]+", ""), *_SPELLINGS)


def _digests(form: Column) -> Column:
    """Digests of a canonical text as a whole without titles, first, and of each of its lines."""
    whole = F.replace(F.regexp_replace(form, _title_lines(), ""), F.lit("\n"), F.lit(""))
    return F.transform(F.concat(F.array(whole), F.split(form, "\n")), lambda part: F.when(part != "", F.sha2(part, 256)))


def usual_forms(text: str) -> list[str]:
    """A licence's text as its copies have it: with any of the addresses and words, and with or without what follows the terms."""
    forms = {text, *(re.sub(_ADDRESS, address, text) for address in _OLD_ADDRESSES)}
    for word, other in _OTHER_WORDS.items():
        forms |= {form.replace(word, other) for form in forms}
    for form in list(forms):
        terms, mark, _ = form.partition(_LAST_TERM)
        forms |= {terms, terms + mark}
    return sorted(forms)


def known_licences(spark: SparkSession) -> DataFrame:
    """(licence, text) of the licences and notices that come with the library, each text in its usual forms.

    A licence's text doesn't say whether later versions may be chosen, so it counts as that version only.
    """
    texts = [(path.stem, form) for path in sorted(TEXTS.glob("*.txt")) for form in usual_forms(path.read_text(encoding="utf-8"))]
    return spark.createDataFrame(texts + [(licence, notice) for notice, licence in NOTICES.items()], "licence string, text string")


def scan_licences(docs: DataFrame, known: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, licence, notices) for every doc_id of ``docs``.

    ``licence`` is the known licence or notice that the whole text is, else null;
    ``notices`` are those that any of its lines is, sorted, or an empty array.
    ``known`` (licence, text) is a hand-kept list and is broadcast.  If two of its
    texts have one canonical form, the first licence by name counts.  Null and
    empty texts have no licence.  Rows that repeat a doc_id, a null one too, are read as one document.
    """
    table = known.select(_digests(canonical(F.col("text")))[0].alias("digest"), "licence").where("digest is not null").groupBy("digest").agg(F.min("licence").alias("licence"))
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    parts = rows.select("doc_id", F.posexplode(_digests(canonical(F.col("text")))).alias("part", "digest"))
    found = parts.join(F.broadcast(table), "digest").groupBy("doc_id").agg(F.min(F.when(F.col("part") == 0, F.col("licence"))).alias("licence"), F.sort_array(F.collect_set(F.when(F.col("part") > 0, F.col("licence")))).alias("notices"))
    every = rows.select("doc_id").distinct()
    return every.join(found.withColumnRenamed("doc_id", "found_in"), F.col("doc_id").eqNullSafe(F.col("found_in")), "left").select("doc_id", "licence", F.coalesce("notices", F.array().cast("array<string>")).alias("notices"))
