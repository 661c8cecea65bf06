"""Find stretches of words that repeat with a fixed period, and cut them to one period.

A run is a stretch of words with smallest period q (words q apart are equal), at
least REPEATS periods and MIN_WORDS words long, that no neighbouring word extends.

A suffix automaton takes in the words one by one.  Its suffix links form a tree in
which every node stands for strings with the same ends; a link-cut tree keeps the
nodes that were last seen at the same word on one path.  Each new word runs up from
its node to the root and recolours the paths that it crosses.  A path last seen p
words ago whose longest string has L words shows that the last L + p words have
period p; no smaller one, since that would have been seen later.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from polarity.llm.similar_texts import mix

MIN_WORDS = 24
REPEATS = 3
# A run holds a string of so many words at least that recurs one period later.
RECURRING = MIN_WORDS - MIN_WORDS // REPEATS


def runs_of(codes: list[int], repeats: int = REPEATS) -> list[tuple[int, int, int]]:
    """(start, length, period) of every maximal stretch of ``repeats`` periods or more.

    Time is n log n in the number of codes; memory grows in proportion to it.
    Node 0 stands for no node, node 1 for the empty string; the latter is left out of the paths.
    """
    length, link, following = [0, 0], [0, 0], [{}, {}]
    left, right, up, seen = [0, 0], [0, 0], [0, 0], [0, 0]  # paths as splay trees; seen is right at their roots

    def rotate(x: int) -> None:
        y = up[x]
        z = up[y]
        if z:
            if left[z] == y:
                left[z] = x
            elif right[z] == y:
                right[z] = x
        if left[y] == x:
            left[y] = inner = right[x]
            right[x] = y
        else:
            right[y] = inner = left[x]
            left[x] = y
        if inner:
            up[inner] = y
        up[y], up[x], seen[x] = x, z, seen[y]

    def splay(x: int) -> None:
        while (y := up[x]) and (left[y] == x or right[y] == x):
            if (z := up[y]) and (left[z] == y or right[z] == y):
                rotate(y if (left[z] == y) == (left[y] == x) else x)
            rotate(x)

    def add(size: int, parent: int, edges: dict[int, int]) -> int:
        for column, value in ((length, size), (link, parent), (following, edges), (left, 0), (right, 0), (up, 0), (seen, 0)):
            column.append(value)
        return len(length) - 1

    found, current, last = [], {}, 1
    for end, code in enumerate(codes, 1):
        node, at = add(end, 1, {}), last
        while at and code not in following[at]:
            following[at][code] = node
            at = link[at]
        if at:
            parent = following[at][code]
            if length[parent] != length[at] + 1:  # its shorter strings now end here too: put them above it
                below, parent = parent, add(length[at] + 1, link[parent], dict(following[parent]))
                while at and following[at].get(code) == below:
                    following[at][code] = parent
                    at = link[at]
                link[below] = parent
                splay(below)
                if left[below]:
                    left[parent] = left[below]
                    up[left[below]] = parent
                left[below], up[parent] = parent, below
            link[node] = up[node] = parent
        last = lower = node
        while path := up[lower]:
            splay(path)
            period, size = end - seen[path], length[path]
            if (repeats - 1) * period <= size:
                start = end - period - size
                if current.get(period, (-1,))[0] != start:
                    if period in current:
                        found.append((*current[period], period))
                current[period] = (start, end - start)
            if right[path]:
                seen[right[path]] = seen[path]
            right[path] = lower
            lower = path
        seen[lower] = end
    return sorted(found + [(*run, period) for period, run in current.items()])


def recurring_stretches(codes: np.ndarray) -> list[tuple[int, int]]:
    """(start, end) of the stretches covered by strings of RECURRING words that occur more than once.

    Every run lies in one of them, so the rest of a text needs no closer look.
    """
    if len(codes) < MIN_WORDS:
        return []
    hashes, size = mix(codes.astype(np.uint64), 1), 1
    while size < RECURRING:
        step = min(size, RECURRING - size)
        hashes = mix(hashes[:-step] * np.uint64(3) + hashes[step:], size + 1)
        size += step
    order = np.argsort(hashes)
    equal = hashes[order[1:]] == hashes[order[:-1]]
    if not equal.any():
        return []
    edges = np.zeros(len(codes) + 1, np.int64)
    starts = np.unique(np.concatenate([order[1:][equal], order[:-1][equal]]))
    edges[starts] += 1
    np.subtract.at(edges, starts + RECURRING, 1)
    covered = np.diff(np.concatenate([[False], np.cumsum(edges[:-1]) > 0, [False]]).astype(np.int8))
    return [(a, b) for a, b in zip(np.flatnonzero(covered > 0).tolist(), np.flatnonzero(covered < 0).tolist()) if b - a >= MIN_WORDS]


def word_runs(words: list[bytes]) -> list[tuple[int, int, int]]:
    """(start, length, period) of the runs of a text, by start and period; words count from 0."""
    numbers = dict(zip(words, range(len(words))))
    codes = np.array([*map(numbers.__getitem__, words)], np.int64)
    return [(a + start, length, period) for a, b in recurring_stretches(codes)
            for start, length, period in runs_of(codes[a:b].tolist()) if length >= MIN_WORDS]


def collapse(text: str | None) -> tuple[list[tuple[int, int, int]], str]:
    """The runs of a text, and its words joined by one space without those after each run's first period."""
    words = (text or "").encode().split()  # at the bytes 20 and 09 to 0D
    runs = word_runs(words)
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period:start + length] = False
        words = [words[i] for i in np.flatnonzero(kept).tolist()]
    return runs, b" ".join(words).decode()


def collapse_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``runs`` (array of start, length, period) and ``collapsed`` (the text without
    repeated periods) to each row; columns of these names are replaced.

    Words are the parts between white space (``[\\x20\\x09-\\x0D]``) and compare exactly.
    A null text counts as empty and collapses to an empty one.
    """
    numbers = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
    result = pa.struct([("runs", numbers), ("collapsed", pa.string())])

    @F.arrow_udf("runs array<struct<start:long,length:long,period:long>>, collapsed string")
    def collapsed(texts: pa.Array) -> pa.Array:
        found = [collapse(x.as_py()) for x in texts]
        runs = [[dict(zip(("start", "length", "period"), run)) for run in runs] for runs, _ in found]
        return pa.StructArray.from_arrays([pa.array(runs, numbers), pa.array([t for _, t in found], pa.string())], fields=list(result))

    columns = [c for c in docs.columns if c not in ("runs", "collapsed")]
    return docs.withColumn("collapsed", collapsed(F.col(text))).select(*columns, "collapsed.runs", "collapsed.collapsed")


def strongest(runs: Column) -> Column:
    """The run with the most periods, compared exactly; the first of equal ones, null without runs."""
    more = lambda best, run: run["length"] * best["period"] > best["length"] * run["period"]
    return F.aggregate(runs, F.get(runs, F.lit(0)), lambda best, run: F.when(more(best, run), run).otherwise(best))


def run_report(docs: DataFrame) -> DataFrame:
    """For each document the number of runs, its strongest run, and digests of all runs and of the collapsed text."""
    found = collapse_runs(docs.select("doc_id", "text")).withColumn("best", strongest(F.col("runs")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
                        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
                        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
