"""Funded projects whose titles resemble those of new calls.

Similarity is the share of common words among all words of two titles. Titles
with few different words between them share some with almost every other title,
so looking titles up by their words would compare nearly all pairs one by one.
Here each word has a bitmap of the projects that have it, and adding up the
bitmaps of a title's words counts the common words of 64 projects at a time.
Spark deals the projects to groups of bounded size and merges the best of each.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grantflow.operators.ordering import top_per_group
from grantflow.plans.feeds import new_calls_at
from grantflow.plans.insights import first_project_rows
from grantflow.session import ship_package, work_dir
from grantflow.sources.extracts import curated_projects
from grantflow.sources.tables import Landing

#: Most titles of either side in one group, on average.
GROUP_TITLES = 1 << 18
#: Words that have a bitmap at the same time, unless one title has more.
BITMAPS = 2048
#: 64-bit cells counted at once, few enough for a processor's cache.
_CELLS = 8192


def title_words(title: Column | str) -> Column:
    """Distinct runs of letters and digits in lower case, sorted."""
    found = F.regexp_extract_all(title, F.lit(r"[\p{L}\p{N}]+"), F.lit(0))
    return F.array_sort(F.array_distinct(F.transform(found, F.lower)))


def _common_words(bitmaps: np.ndarray, words: np.ndarray) -> list[np.ndarray]:
    """How many of each title's ``words`` every project has, as binary digits, lowest first."""
    digits: list[np.ndarray] = []
    for n, word in enumerate(words.T, 1):
        carry = bitmaps[word]
        for i, digit in enumerate(digits):
            digits[i], carry = digit ^ carry, digit & carry
        if n.bit_length() > len(digits):
            digits.append(carry)
    return digits


def _at_least(digits: list[np.ndarray], least: int) -> np.ndarray:
    """Bitmap of the numbers in ``digits`` that are ``least`` or more."""
    met = np.full_like(digits[0], np.iinfo(np.uint64).max)
    for i, digit in enumerate(digits):
        met = digit & met if least >> i & 1 else digit | met
    return met


class _Best:
    """The ``k`` most similar projects of each title so far; lower IDs come first among equals."""

    def __init__(self, titles: int, k: int):
        self.similarity, self.project = np.zeros((titles, k)), np.zeros((titles, k), np.int64)

    def add(self, title: np.ndarray, project: np.ndarray, similarity: np.ndarray) -> None:
        k, changed = self.project.shape[1], np.unique(title)
        title = np.concatenate([title, np.repeat(changed, k)])
        project = np.concatenate([project, self.project[changed].ravel()])
        similarity = np.concatenate([similarity, self.similarity[changed].ravel()])
        order = np.lexsort((project, -similarity, title))
        title = title[order]
        rank = np.arange(len(title)) - np.searchsorted(title, title)
        title, rank, order = title[rank < k], rank[rank < k], order[rank < k]
        self.project[title, rank], self.similarity[title, rank] = project[order], similarity[order]


def most_similar(titles: pa.Table, projects: pa.Table, k: int) -> pa.Table:
    """The best ``k`` of ``projects`` (projectID, found) for each of ``titles`` (number, words)."""
    titles = titles.take(pc.sort_indices(pc.list_value_length(titles["words"])))
    projects = projects.append_column("size", pc.list_value_length(projects["found"])).sort_by([("size", "ascending"), ("projectID", "ascending")])
    # Projects with equally many words stand together, each such run from a new cell on.
    sizes, counts = np.unique(projects["size"].to_numpy(), return_counts=True)
    cells = np.concatenate([[0], np.cumsum(-(-counts // 64))])
    place = np.arange(len(projects)) + np.repeat(64 * cells[:-1] - np.cumsum(counts) + counts, counts)
    ids = np.zeros(64 * cells[-1], np.int64)
    ids[place] = projects["projectID"].to_numpy()
    known = pc.list_flatten(projects["found"]).combine_chunks().dictionary_encode()
    their_word, their_place = known.indices.to_numpy(), np.repeat(place, projects["size"].to_numpy())
    # A word that no project has gets the number behind the last one.
    ours = pc.fill_null(pc.index_in(pc.list_flatten(titles["words"]), known.dictionary), len(known.dictionary)).to_numpy()
    n = pc.list_value_length(titles["words"]).to_numpy()
    starts = np.cumsum(n) - n
    part = starts // BITMAPS if len(known.dictionary) > BITMAPS else np.zeros_like(starts)
    best = _Best(len(n), k)
    for first, last in zip(*(np.searchsorted(part, np.unique(part), side) for side in ("left", "right"))):
        used = np.unique(ours[starts[first]:starts[last - 1] + n[last - 1]])
        row = np.full(len(known.dictionary) + 1, len(used))
        row[used] = np.arange(len(used))
        row[-1] = len(used)
        wanted = row[their_word] < len(used)
        bitmaps = np.zeros((len(used) + 1, cells[-1]), np.uint64)
        at = their_place[wanted]
        np.bitwise_or.at(bitmaps, (row[their_word[wanted]], at // 64), np.uint64(1) << (at % 64).astype(np.uint64))
        for run in np.argsort(-counts):
            size, here = int(sizes[run]), np.ascontiguousarray(bitmaps[:, cells[run]:cells[run + 1]])
            step = max(1, _CELLS // here.shape[1])
            for a in range(first, last, step):
                z = min(a + step, last)
                length, reached, column = n[a:z], best.similarity[a:z, -1], np.arange(n[z - 1])
                # Fewer common words than this can't change any of these titles' results.
                needed = max(1, int(np.ceil((reached * (length + size) / (1 + reached)).min() - 1e-6)))
                common = min(size, int(length[-1]))
                if common < needed:
                    continue
                words = np.where(column < length[:, None], row[ours[np.minimum(starts[a:z, None] + column, len(ours) - 1)]], len(used))
                digits = _common_words(here, words)
                common = needed if reached.all() else common
                met = _at_least(digits, common)
                while common > needed and np.bitwise_count(met).sum(axis=1, dtype=np.int64).min() < k:
                    common -= 1
                    met = _at_least(digits, common)
                title, cell = np.nonzero(met)
                hit, bit = np.nonzero(np.unpackbits(met[title, cell].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
                title, cell = title[hit], cell[hit]
                shared = sum(((d[title, cell] >> bit.astype(np.uint64)) & np.uint64(1)).astype(np.int64) << i for i, d in enumerate(digits))
                similarity = shared / (length[title] + size - shared)
                better = similarity >= reached[title]
                best.add(a + title[better], ids[64 * (cells[run] + cell) + bit][better], similarity[better])
    title, rank = np.nonzero(best.similarity)
    return pa.table({"number": titles["number"].take(pa.array(title)), "projectID": best.project[title, rank],
                     "similarity": best.similarity[title, rank]})


def _stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` from the shared working folder, so that they are worked out once."""
    path = work_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def similar_titles(titles: DataFrame, projects: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` projects most similar to each of ``titles``.

    ``titles`` has ``number``, which tells them apart, and ``words``
    (``title_words``), ``projects`` has projectID and title, one row each.
    Returns ``number``, ``rank`` from 1, projectID, title and similarity; equal
    similarity puts the lower projectID first. Titles without words, and
    projects that share none, give no rows.
    """
    spark = titles.sparkSession
    ship_package(spark)
    ours = titles.select("number", "words").where(F.size("words") > 0)
    theirs = _stored(projects.select("projectID", "title", title_words("title").alias("found"))
                     .where((F.size("found") > 0) & F.col("projectID").isNotNull()), "projects")
    groups = max(2 * spark.sparkContext.defaultParallelism, theirs.count() // GROUP_TITLES + 1)
    shares = ours.count() // GROUP_TITLES + 1

    def dealt(rows: DataFrame, key: str, own: str, n: int, other: str, others: int) -> DataFrame:
        """Each row in one of ``n`` parts of its side, once for every part of the other side."""
        return (rows.withColumn(own, F.pmod(F.xxhash64(key), F.lit(n)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))).groupBy("group", "share"))

    def compare(some: pa.Table, others: pa.Table) -> pa.Table:
        if not some.num_rows or not others.num_rows:
            return pa.table({"number": pa.array([], pa.int64()), "projectID": pa.array([], pa.int64()), "similarity": pa.array([], pa.float64())})
        return most_similar(some, others, k)

    found = (dealt(ours, "number", "share", shares, "group", groups)
             .cogroup(dealt(theirs.select("projectID", "found"), "projectID", "group", groups, "share", shares))
             .applyInArrow(compare, "number long, projectID long, similarity double"))
    return (top_per_group(found, ["number"], [F.desc("similarity"), F.asc("projectID")], k, "rank")
            .join(theirs.select("projectID", "title"), "projectID").select("number", "rank", "projectID", "title", "similarity"))


def related_projects(calls: DataFrame, projects: DataFrame, k: int = 5) -> DataFrame:
    """For each call topic, the ``k`` projects with the most similar titles (first row per project)."""
    # Stored numbers stay the same when a task is repeated.
    topics = _stored(calls.select("ccm2Id", "topicTitle", title_words("topicTitle").alias("words"))
                     .withColumn("number", F.monotonically_increasing_id()), "topics")
    found = similar_titles(topics, first_project_rows(projects).select("projectID", "title"), k)
    return topics.join(found, "number").select("ccm2Id", F.col("rank").cast("int").alias("rank"), "topicTitle", "projectID",
                                              F.col("title").alias("projectTitle"), "similarity")


def new_call_related_projects_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five funded projects with similar titles for each newly added topic."""
    return related_projects(new_calls_at(spark, data_dir), curated_projects(Landing(spark, data_dir).projects))
