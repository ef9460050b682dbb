"""Brute-force reference implementations for jobs that cannot be expressed in SQL."""

from __future__ import annotations

import io
import zipfile
from collections import Counter, defaultdict
from collections.abc import Hashable, Iterable
from itertools import permutations
from typing import NamedTuple

import pyarrow.parquet as pq


class Archive(NamedTuple):
    """A delivered archive, parsed character by character."""

    archive_id: int
    feed: str
    status: str
    member: str | None = None
    header: tuple = ()
    lines: tuple = ()

    def records(self, cut_long: bool = False) -> list[list]:
        """Return records padded to header width. Skip longer ones, or truncate if ``cut_long``."""
        width = len(self.header)
        valid_lines = (line for line in self.lines if cut_long or len(line) <= width)
        return [(line + [None] * width)[:width] for line in valid_lines]

    def counts(self) -> tuple[int, int, int]:
        """Return the counts of accepted, padded and skipped records."""
        diffs = [len(line) - len(self.header) for line in self.lines]
        return (
            sum(n <= 0 for n in diffs),
            sum(n < 0 for n in diffs),
            sum(n > 0 for n in diffs),
        )


def read_table(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def read_archives(folder: str) -> list[Archive]:
    return [
        Archive(row["archive_id"], row["feed"], *_parse_archive(row["content"]))
        for row in read_table(folder, "raw_archive")
    ]


def _parse_archive(content: bytes | None) -> tuple:
    try:
        archive = zipfile.ZipFile(io.BytesIO(content or b""))
        members = [name for name in archive.namelist() if name.upper().endswith(".TSV")]
        if not members:
            return ("no_tsv",)
        lines = parse_tsv(archive.read(members[0]).decode("utf-8-sig"))
    except (zipfile.BadZipFile, ValueError):
        return ("unreadable",)
    return "landed", members[0], tuple(lines[0] if lines else ()), tuple(lines[1:])


def parse_tsv(text: str) -> list[list[str | None]]:
    """Parse each non-empty line into a list of fields."""
    lines, fields, field, pos = [], [], "", 0
    line_start = field_start = 0
    while pos <= len(text):
        if pos == field_start and text.startswith('"', pos):
            while text.startswith('"', pos):
                closing_quote = text.index('"', pos + 1)
                field += text[pos + (pos == field_start) : closing_quote]
                pos = closing_quote + 1
        elif pos == len(text) or text.startswith(("\t", "\n", "\r\n"), pos):
            fields.append(field or None)
            delimiter_len = 2 if text.startswith("\r\n", pos) else 1
            if not text.startswith("\t", pos):
                if pos > line_start:
                    lines.append(fields)
                fields, line_start = [], pos + delimiter_len
            field, pos = "", pos + delimiter_len
            field_start = pos
        else:
            field += text[pos]
            pos += 1
    return lines


def joint_patents(links: Iterable[tuple], known: Iterable[str]) -> dict[str, Counter]:
    """Count the patents each known inventor shares with each co-inventor, omitting isolates."""
    inventors_by_patent = defaultdict(set)
    known = set(known)
    for patent_id, inventor_id in links:
        if patent_id is not None and inventor_id in known:
            inventors_by_patent[patent_id].add(inventor_id)
    shared_counts = defaultdict(Counter)
    for inventors in inventors_by_patent.values():
        for src, dst in permutations(inventors, 2):
            shared_counts[src][dst] += 1
    return dict(shared_counts)


def components(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    neighbours, labels = defaultdict(set), {}
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    for start in sorted(nodes):
        stack = [start]
        while stack:
            node = stack.pop()
            if node not in labels:
                labels[node] = start
                stack += neighbours[node]
    return labels


def page_rank(graph: dict[str, Counter], iterations: int) -> dict[str, float]:
    ranks = dict.fromkeys(graph, 1 / max(len(graph), 1))
    for _ in range(iterations):
        ranks = {
            node: 0.15 / len(ranks)
            + 0.85 * sum(ranks[n] / len(graph[n]) for n in neighbours)
            for node, neighbours in graph.items()
        }
    return ranks


def nearest_leaders(
    graph: dict[str, Counter], leaders: Iterable[str]
) -> dict[str, tuple]:
    """Map each reachable node to ``(distance, leader)`` for its nearest leader."""
    nearest = {}
    for leader in leaders:
        visited, frontier, distance = {leader}, {leader}, 0
        while frontier:
            for node in frontier:
                nearest[node] = min(
                    nearest.get(node, (distance, leader)), (distance, leader)
                )
            frontier = {
                neighbour for node in frontier for neighbour in graph.get(node, ())
            } - visited
            visited = visited | frontier
            distance = distance + 1
    return nearest


def modularity(graph: dict[str, Counter], community: dict[str, str]) -> float:
    volumes, internal_degree = Counter(), 0
    for node, neighbours in graph.items():
        volumes[community[node]] += len(neighbours)
        internal_degree += sum(
            community[neighbour] == community[node] for neighbour in neighbours
        )
    total = volumes.total()
    return internal_degree / total - sum(
        (volume / total) ** 2 for volume in volumes.values()
    )


def within_one_edit(a: str, b: str) -> bool:
    shorter, longer = sorted((a, b), key=len)
    if len(shorter) == len(longer):
        return sum(x != y for x, y in zip(a, b, strict=True)) <= 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))
