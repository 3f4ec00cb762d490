"""License notices in texts, by the Dice coefficient of word pairs with known notices."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Usual short notices of common licenses.
NOTICES = (
    ("AGPL-3.0", "This program is licensed under the GNU Affero General Public License, version 3"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("LGPL-2.1", "This library is licensed under the GNU Lesser General Public License, version 2.1"),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", "Released under the MIT License"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
)

GNU_HEADER = (
    "This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published by "
    "the Free Software Foundation, either version {version} of the License, or (at your option) any later version. "
    "This {work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied "
    "warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} for more details. "
)

#: Usual headers of source files.
HEADERS = (
    ("AGPL-3.0", GNU_HEADER.format(work="program", name="Affero General Public License", version="3")),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
                   "software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR "
                   "CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing "
                   "permissions and limitations under the License."),
    ("GPL-2.0", GNU_HEADER.format(work="program", name="General Public License", version="2")),
    ("GPL-3.0", GNU_HEADER.format(work="program", name="General Public License", version="3")),
    ("LGPL-2.1", GNU_HEADER.format(work="library", name="Lesser General Public License", version="2.1")),
    ("LGPL-3.0", GNU_HEADER.format(work="library", name="Lesser General Public License", version="3")),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
                "not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
)

#: Full license texts, in files named after their license.
TEXTS = Path(__file__).with_name("license_texts")


def known_notices() -> tuple[tuple[str, str], ...]:
    """(license, notice) of the short notices, the headers and the full texts."""
    return NOTICES + HEADERS + tuple((file.stem, file.read_text("utf-8")) for file in sorted(TEXTS.glob("*.txt")))


def words_of(text: Column) -> Column:
    """Lower-case words of letters and digits."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def pairs_of(words: Column) -> Column:
    """A hash for every word and the one after it; none for the last word."""
    hashes = F.zip_with(words, F.slice(words, 2, F.size(words)), lambda a, b: F.xxhash64(a, b))
    return F.slice(hashes, 1, F.greatest(F.size(words) - 1, F.lit(0)))


def notice_table(spark: SparkSession, notices: tuple[tuple[str, str], ...] | None = None) -> DataFrame:
    """(license, notice) rows of the given notices, or of all known ones."""
    return spark.createDataFrame(list(known_notices() if notices is None else notices), "license string, notice string")


def shared(pairs: Column, known: Column) -> Column:
    """How many different pairs are in both."""
    return F.size(F.array_intersect(pairs, known))


def find_licenses(docs: DataFrame, notices: DataFrame, similarity: float = 0.8, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, line, license, similarity) for every license notice in a text.

    A notice is a run of words, over any number of lines or within one; line is where it
    begins, counted from 0. The similarity is the Dice coefficient: twice the shared
    word pairs over the pairs of both. A run can reach it only if its
    number of pairs is close enough to the notice's, and only if the text holds
    enough of the notice's pairs at all, so most texts are left out before any run is
    compared. Of overlapping runs the one stays that has most shared pairs after
    taking off the pairs that only one side has; then the more similar one, then the first license by
    name. Null texts and texts of fewer than two words match nothing. Rows that repeat a key and
    its text are taken as one document. The notices are sent to every task.
    """
    room = (2 - similarity) / similarity
    pairs, known = F.col("_pairs"), F.col("_known")
    every = pairs_of(words_of(F.col("notice")))
    templates = (
        notices.select("license", F.array_distinct(every).alias("_known"), F.floor(F.size(every) * room + 1e-9).cast("int").alias("_most"))
        .where(F.size("_known") > 0)
        .withColumn("_least", F.ceil(F.size("_known") / room - 1e-9).cast("int"))
    )
    # A run lacks too few of a notice's pairs to miss all of these.
    telling = templates.select(F.explode(F.slice("_known", 1, F.size("_known") - F.col("_least") + 1)).alias("pair"))
    telling = telling.agg(F.collect_set("pair").alias("_telling"))
    held = docs.select(F.col(key), F.col(text).alias("_text"), pairs_of(words_of(F.col(text))).alias("_pairs"))
    held = held.join(F.broadcast(telling), F.arrays_overlap("_pairs", "_telling"), "left_semi")
    lines = F.flatten(F.transform(F.split("_text", "\n"), lambda line, i: F.array_repeat(i, F.size(words_of(line)))))
    likely = held.select(key, "_pairs", F.xxhash64("_text").alias("_print"), lines.alias("_lines")).join(
        F.broadcast(templates), shared(pairs, known) >= F.col("_least")
    )
    inside = likely.withColumn("_in", F.transform(pairs, lambda pair: F.array_contains(known, pair)))
    # The best run begins and ends where pairs of the notice begin and end: one more of them always adds to the similarity.
    # In notices of hundreds of pairs, gaps of half a percent of them are passed over.
    size, start, gap = F.size(pairs), F.col("_start"), F.floor(F.size(known) / 200).cast("int") + 1
    before = lambda i: F.slice("_in", F.greatest(i - gap, F.lit(1)), F.least(i - 1, gap))
    starts = F.filter(F.sequence(F.lit(1), size), lambda i: F.get("_in", i - 1) & ~F.array_contains(before(i), True))
    begun = inside.withColumn("_start", F.explode(starts)).where(shared(F.slice(pairs, start, F.col("_most")), known) >= F.col("_least"))
    last = F.least(start + F.col("_most") - 1, size)
    ends = F.filter(
        F.sequence(start + F.col("_least") - 1, last),
        lambda i: F.get("_in", i - 1) & (~F.array_contains(F.slice("_in", i + 1, gap), True) | (i == last)),
    )

    def counted(end: Column) -> Column:
        run = F.slice(pairs, start, end - start + 1)
        return F.struct(shared(run, known).alias("both"), (F.size(F.array_distinct(run)) + F.size(known)).alias("own"), end.alias("end"))

    def scored(run: Column) -> Column:
        return F.struct((2 * run["both"] / run["own"]).alias("similarity"), (3 * run["both"] - run["own"]).alias("weight"), run["end"].alias("end"))

    runs = begun.withColumn("_best", F.array_max(F.transform(F.transform(ends, counted), scored)))
    runs = runs.where(F.col("_best.similarity") >= similarity)
    found = runs.select(
        key, "_print",
        F.struct(
            (-F.col("_best.weight")).alias("weight"), (-F.col("_best.similarity")).alias("similarity"), "license",
            start.alias("start"), F.col("_best.end").alias("end"), F.element_at("_lines", start).alias("line"),
        ).alias("_run"),
    )
    ranked = found.groupBy(key, "_print").agg(F.array_sort(F.collect_set("_run")).alias("_runs"))
    overlaps = lambda one: lambda other: (one["start"] <= other["end"]) & (other["start"] <= one["end"])
    kept = F.aggregate(
        "_runs", F.slice("_runs", 1, 0), lambda stay, run: F.when(F.exists(stay, overlaps(run)), stay).otherwise(F.concat(stay, F.array(run)))
    )
    return ranked.select(key, F.explode(kept).alias("_run")).select(
        key, F.col("_run.line").alias("line"), F.col("_run.license").alias("license"), (-F.col("_run.similarity")).alias("similarity")
    )
