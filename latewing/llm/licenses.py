"""Find licence statements in texts, with DataFrame functions only.

Parts of a text are compared with licence templates by the Dice coefficient of their sets of
word pairs. Few texts have enough of a template's pairs at all; only those are compared place by place.
"""

from __future__ import annotations

import re
from importlib.resources import files

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def word_pairs(text: str) -> list[str]:
    """The distinct pairs of neighbouring words, in lower case and without marks."""
    words = re.sub("[^a-z0-9]+", " ", text.lower()).split()
    return sorted({f"{a} {b}" for a, b in zip(words, words[1:])})


#: How licences are named after "SPDX-License-Identifier:", with the endings that some have.
SPDX = [
    "AGPL-3.0", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "CC-BY-4.0", "CC-BY-NC-4.0", "CC-BY-SA-4.0", "CC0-1.0",
    "GPL-2.0", "GPL-3.0", "ISC", "LGPL-2.1", "LGPL-3.0", "MIT", "MPL-2.0", "Unlicense",
]
SPDX_ENDINGS = {"GPL": ["", "-only", "-or-later"]}


def default_templates() -> list[tuple[str, str]]:
    """(licence, text) of every SPDX line and every paragraph of the texts in ``license_texts``."""
    folder = files("latewing.llm").joinpath("license_texts")
    lines = [
        (name.lower(), f"SPDX-License-Identifier: {name}{ending}")
        for name in SPDX
        for ending in SPDX_ENDINGS.get(name.split("-")[0][-3:], [""])
    ]
    return lines + [
        (file.name.removesuffix(".txt"), paragraph.strip())
        for file in sorted(folder.iterdir(), key=lambda f: f.name)
        for paragraph in file.read_text().split("\n\n")
    ]


def normal(text: Column) -> Column:
    """Words in lower case with one space between them; anything but a to z and digits is a mark."""
    return F.btrim(F.regexp_replace(F.lower(text), "[^a-z0-9]+", " "))


def pairs_in_order(words: Column) -> Column:
    """The pairs of neighbouring words of a normal text."""
    words = F.split(words, " ")
    return F.array_compact(F.zip_with(words, F.slice(words, 2, 1 << 30), lambda a, b: F.concat(a, F.lit(" "), b)))


def find_licenses(
    docs: DataFrame,
    templates: list[tuple[str, str]] | None = None,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``id_col`` and ``matches`` for every row: the licences found, each with its best score.

    From every word on, the next words, as many as the template has, are compared with it. So
    notices are found that begin otherwise, are wrapped, stand in comments or have other text
    around them.
    ``matches`` is an array of (``license``, ``dice``) with ``dice`` >= ``threshold``, sorted by
    licence; it is empty for a text that is null, empty or states no licence. Letters other than
    a to z count as marks. Rows are handled one by one, without a shuffle; other columns are ignored.

    ``templates`` are (licence, text) pairs, by default those of ``default_templates``.
    """
    templates = [(name, text) for name, text in templates or default_templates() if word_pairs(text)]
    sets = [(name, word_pairs(text)) for name, text in templates]
    # 2 |A and B| >= t (|A| + |B|) needs |A and B| >= |B| t / (2 - t), as A holds what both have.
    share = threshold / (2 - threshold) - 1e-9

    def once(rows: DataFrame, value: Column, name: str) -> DataFrame:
        """Adds a column that Spark doesn't compute again for each use: what is exploded is computed first."""
        return rows.select("*", F.explode_outer(F.array(value)).alias(name))

    rows = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    rows = once(rows, pairs_in_order(normal(F.col("_text"))), "_pairs")
    strings = lambda values: F.array(*[F.lit(v) for v in values])
    known = strings(sorted({pair for _, pairs in sets for pair in pairs}))
    rows = once(rows, F.array_intersect(known, "_pairs"), "_known")

    def best(pairs: list[str]) -> Column:
        """The highest coefficient of a template with as many words in a row; 0 if the text lacks too many pairs."""

        def dice(start: Column) -> Column:
            window = F.array_distinct(F.slice("_pairs", start, len(pairs)))
            return F.size(F.array_intersect(strings(pairs), window)) * 2.0 / (F.size(window) + len(pairs))

        enough = F.size(F.array_intersect(strings(pairs), "_known")) >= len(pairs) * share
        return F.when(enough, F.array_max(F.transform(F.sequence(F.lit(1), F.size("_pairs")), dice))).otherwise(0.0)

    def found(name: str) -> Column:
        return F.array_max(F.array(*[best(pairs) for other, pairs in sets if other == name]))

    names = sorted({name for name, _ in sets})
    scores = F.array(*[F.struct(F.lit(n).alias("license"), found(n).alias("dice")) for n in names])
    none = F.array().cast("array<struct<license:string,dice:double>>")
    return rows.select(
        id_col,
        F.when(F.size("_known") > 0, F.filter(scores, lambda m: m["dice"] >= threshold)).otherwise(none).alias("matches"),
    )
