"""Judge URLs by allow and block rules for hosts and path beginnings.

The rules become an array of sorted 64-bit xxhash digests beside their full
strings. Every machine fetches the files once and its tasks memory-map them, so
they share one copy. A task looks up all host endings and path beginnings of a
batch of URLs in one vectorised binary search and confirms each digest found
by comparing strings.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from martlet.llm.batches import with_batch_columns

FILES = ("digests", "ends", "strings", "allowed")
_folders: list[tempfile.TemporaryDirectory] = []  # removed when this process ends


def host_and_path(url: str | None) -> tuple[str, str]:
    """The host (ASCII letters lower-cased) and the path of a URL; both empty without ``://``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    ends = [i for i in map(rest.find, "?#") if i >= 0]
    host, slash, path = rest[:min(ends, default=len(rest))].partition("/")
    return host.encode().lower().decode(), slash + path


class RuleIndex:
    """The rules of one job, opened on the machine it runs on."""

    def __init__(self, names: dict[str, str], path_lengths: list[int], most_labels: int):
        self.digests, self.ends, self.strings, self.allowed = (
            np.load(SparkFiles.get(names[x]), mmap_mode="r") for x in FILES)
        self.path_lengths, self.most_labels = path_lengths, most_labels

    def string(self, i: int) -> bytes:
        return self.strings[self.ends[i]:self.ends[i + 1]].tobytes()

    def candidates(self, host: str, path: str) -> list[bytes]:
        """Every host ending with every path beginning a rule may have, longest string first."""
        labels = host.rsplit(".", self.most_labels)
        if len(labels) <= self.most_labels:
            endings = [".".join(labels[i:]) for i in range(len(labels))]
        else:
            endings = [".".join(labels[i:]) for i in range(1, len(labels))]
        found = [(e, path[:n]) for e in endings for n in self.path_lengths if n <= len(path)]
        return [(e + p).encode() for e, p in sorted(found, key=lambda x: (-len(x[0]) - len(x[1]), -len(x[0])))]

    def lookup(self, candidates: list[bytes]) -> np.ndarray:
        """The rule equal to each candidate, or -1."""
        wanted = np.fromiter(map(xxhash.xxh64_intdigest, candidates), np.uint64, len(candidates))
        at = np.searchsorted(self.digests, wanted)
        rule = np.full(len(candidates), -1)
        for i in np.flatnonzero((at < len(self.digests)) & (self.digests[np.minimum(at, len(self.digests) - 1)] == wanted)):
            j = at[i]
            while j < len(self.digests) and self.digests[j] == wanted[i]:  # different strings may share a digest
                if self.string(j) == candidates[i]:
                    rule[i] = j
                    break
                j += 1
        return rule


def share_rules(spark: SparkSession, rules: Iterable[tuple[str, str, str]]) -> tuple[dict[str, str], list[int], int]:
    """Write the index of (verdict, host, path) rules and have every machine fetch it."""
    table = {}
    for verdict, host, path in rules:
        if verdict not in ("allow", "block"):
            raise ValueError(f"a rule's verdict is allow or block, not {verdict!r}")
        if path and path[0] != "/":
            raise ValueError(f"a rule's path starts with /: {path!r}")
        if table.setdefault((host, path), verdict) != verdict:
            raise ValueError(f"two rules for {host}{path} disagree")
    if not table:
        raise ValueError("no rules")
    keys = sorted(((xxhash.xxh64_intdigest((h + p).encode()), (h + p).encode(), v) for (h, p), v in table.items()))
    folder = tempfile.TemporaryDirectory(prefix="url-rules-")
    _folders.append(folder)
    arrays = {"digests": np.array([d for d, _, _ in keys], np.uint64),
              "ends": np.cumsum([0, *(len(s) for _, s, _ in keys)], dtype=np.int64),
              "strings": np.frombuffer(b"".join(s for _, s, _ in keys), np.uint8),
              "allowed": np.array([v == "allow" for _, _, v in keys])}
    names = {}
    for name in FILES:
        file = Path(folder.name, f"{Path(folder.name).name}-{name}.npy")
        np.save(file, arrays[name])
        spark.sparkContext.addFile(str(file))
        names[name] = file.name
    return names, sorted({len(p) for _, p in table}), max(h.count(".") + 1 for h, _ in table)


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str, str]], url: str = "url",
               otherwise: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to each row.

    A rule (verdict, host, path) fits its host and all hosts below it, where
    the URL's path starts with the rule's. Of several fitting rules the longest
    string wins, then the longest host. ``rule`` is null and ``verdict`` is
    ``otherwise`` where none fits, which includes null URLs and those without
    ``://``: their host and path are empty. Rows and other columns stay; input
    columns named like an added one are replaced. The list of rules has to fit
    on one machine's disk; it isn't held in the workers' memory.
    """
    index = share_rules(pages.sparkSession, rules)
    at = pages.columns.index(url)

    def compute():
        known = RuleIndex(*index)

        def judge(batch: pa.RecordBatch) -> list:
            parts = [host_and_path(x) for x in batch.column(at).to_pylist()]
            candidates = [known.candidates(*x) for x in parts]
            found = known.lookup([c for x in candidates for c in x])
            rules, verdicts, start = [], [], 0
            for own in candidates:
                fitting = found[start:start + len(own)]
                start += len(own)
                best = next((int(i) for i in fitting if i >= 0), None)
                rules.append(None if best is None else known.string(best).decode())
                verdicts.append(otherwise if best is None else "allow" if known.allowed[best] else "block")
            return [[h for h, _ in parts], [p for _, p in parts], rules, verdicts]

        return judge

    return with_batch_columns(pages, "host string, path string, rule string, verdict string", compute)
