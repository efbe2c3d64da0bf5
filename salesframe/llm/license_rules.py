"""Licences named or quoted in texts, found by ordered rules.

``license_rules.txt`` lists the wordings, the most telling first.  A rule is
tried only on texts that have one of its words.  Where findings overlap, one
that lies within another goes, and of others the earlier rule's stays.  So
"GNU Lesser General Public License, version 2.1" is one finding.

Plain names are reported apart from that, at every place where they stand.
"""

from __future__ import annotations

import pkgutil
import re
from bisect import bisect
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesframe.llm.byte_words import lowered, numbered, text_bytes, words
from salesframe.llm.common import id_and_text, slices, table, with_id

#: Names whose every place is reported, and what they stand for.
NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
_GAP = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])
_GAPS = re.compile(r"[\x00-\x2f\x3a-\x60\x7b-\x7f]+")
_SHORT = {
    "{license}": "licen[sc]e",
    "{later}": "(?:of the licen[sc]e )?(?:or|and)(?: at your option)?(?: any)? later(?: versions?)?",
    "{spdx}": "spdx licen[sc]e identifier",
}


def parsed_rules(lines: str) -> list[tuple[str, list[str], str]]:
    """Label, words of which one must occur, and expression of each rule in
    order, with one rule for each version of a line."""
    found = []
    for line in lines.splitlines():
        if not line or line.startswith("#"):
            continue
        label, gate, expression, *versions = line.split(" | ")
        for name, meaning in _SHORT.items():
            expression = expression.replace(name, meaning)
        for version in versions[0].split() if versions else [""]:
            # a last zero may be left out
            number = version.removesuffix(".0").replace(".", " ") + ("" if "." in version.removesuffix(".0") else "(?: 0)?")
            spelled = expression.replace("{v}", f"(?:version |ver |v )?v?{number}")
            found.append((label.replace("{v}", version), gate.split(), spelled))
    return found


@cache
def _compiled(names: tuple[tuple[str, str], ...]) -> tuple[list[tuple[str, re.Pattern]], dict[str, list[int]]]:
    """All rules, plain names first, and which of them each word calls for."""
    lines = pkgutil.get_data(__package__, "license_rules.txt").decode()
    rules = [(label, phrase.split()[:1], re.escape(phrase)) for phrase, label in names] + parsed_rules(lines)
    called = defaultdict(list)
    for i, (_, gate, _) in enumerate(rules):
        for word in gate:
            called[word].append(i)
    return [(label, re.compile(f"(?<= )(?:{expression})(?= )")) for label, _, expression in rules], dict(called)


def resolved(found: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """The findings (start, end, rule) that stay, in order of their places."""
    outer: list[tuple[int, int, int]] = []
    for finding in sorted(found, key=lambda f: (f[0], -f[1], f[2])):
        if not outer or finding[1] > outer[-1][1]:
            outer.append(finding)
    kept: list[tuple[int, int, int]] = []
    for finding in sorted(outer, key=lambda f: (f[2], f[0])):
        at = bisect(kept, finding)
        if (at == 0 or kept[at - 1][1] <= finding[0]) and (at == len(kept) or finding[1] <= kept[at][0]):
            kept.insert(at, finding)
    return kept


def _in_words(text: str, found: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Findings with their places in words instead of letters."""
    word, at, numbers = 0, 1, {}
    for place in sorted({p for start, end, _ in found for p in (start, end + 1)}):
        word += text.count(" ", at, place)
        at, numbers[place] = place, word
    return [(numbers[start], numbers[end + 1], rule) for start, end, rule in found]


def findings(text: str, rules: list[int], compiled: list[tuple[str, re.Pattern]], n_names: int) -> tuple[list[dict], list[dict]]:
    """Places of the plain names and the findings of the other rules in a lower-case text."""
    text = f" {_GAPS.sub(' ', text).strip()} "
    found = _in_words(text, [(*m.span(), i) for i in rules for m in compiled[i][1].finditer(text)])
    row = lambda f: {"start": f[0], "end": f[1], "label": compiled[f[2]][0]}
    return [row(f) for f in sorted(found) if f[2] < n_names], [row(f) for f in resolved([f for f in found if f[2] >= n_names])]


def _scan(names: tuple[tuple[str, str], ...]):
    places = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("label", pa.string())]))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compiled, called = _compiled(names)
        gates = pa.array([w.encode() for w in called], pa.large_binary())
        for batch in slices(batches):
            data, offsets = text_bytes(batch.column("text"))
            data = lowered(data)
            starts, ends, sizes = words(data, offsets, _GAP)
            number, contents = numbered(data, starts, ends)
            gate = pc.index_in(contents, gates).fill_null(-1).to_numpy()[number] if len(number) else number
            at = np.flatnonzero(gate >= 0)
            text = np.searchsorted(np.cumsum(sizes), at, "right")
            wanted = defaultdict(set)
            for i, g in np.unique(np.stack([text, gate[at]], 1), axis=0).tolist():
                wanted[i].update(called[gates[g].as_py().decode()])
            named, others = [[] for _ in sizes], [[] for _ in sizes]
            for i, rules in wanted.items():
                own = data[offsets[i] : offsets[i + 1]].tobytes().decode()
                named[i], others[i] = findings(own, sorted(rules), compiled, len(names))
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(named, places), pa.array(others, places)],
                ["doc_id", "n_words", "names", "findings"],
            )

    return run


def licenses(docs: DataFrame, names: dict[str, str] | None = None) -> DataFrame:
    """Find licences in each text.  Words are runs of ASCII letters and digits
    and all other characters beyond ASCII; A-Z are lower-cased.

    Returns one row per input row: doc_id, n_words, names (every place of the
    phrases in ``names``, NAMES unless given) and findings (what the rules found,
    without overlaps), both with start and end in words and a label; and score,
    n / (n + 1) for the n words of the longest finding or name, since long
    wordings rarely stand there by chance.

    Null and empty texts have no words and score 0.  Every row is judged alone,
    so repeated rows and missing ids change nothing.  Long texts are searched
    whole.  An empty table gives an empty result.
    """
    place = "array<struct<start: long, end: long, label: string>>"
    docs = id_and_text(docs)
    found = docs.mapInArrow(_scan(tuple((NAMES if names is None else names).items())), with_id(docs, f"n_words long, names {place}, findings {place}"))
    longest = F.coalesce(F.array_max(F.transform(F.concat("names", "findings"), lambda f: f["end"] - f["start"])), F.lit(0))
    return found.withColumn("score", longest / (longest + 1))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the licences it names and where the first and last name stands."""
    found = licenses(table(spark, folder, "documents"))
    labels = lambda *of: F.array_join(F.array_sort(F.array_distinct(F.concat(*(F.col(f"{name}.label") for name in of)))), ",")
    return found.select(
        "doc_id", "n_words", F.size("names").cast("long").alias("n_base"),
        F.array_min("names.start").alias("first_word"), F.array_max("names.start").alias("last_word"),
        labels("names").alias("base_labels"), labels("names", "findings").alias("labels"), "score",
    )
