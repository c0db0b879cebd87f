"""Secret scans: long tokens in texts, with a random forest that removes false positives.

Every long enough run of the characters that keys and hashes are made of is a
candidate.  The forest judges it by its length, how its characters change from
one kind to another, how much of it ordinary words cover, the path of the text
and the words around it.  It is trained from findings that people, or rules,
have labelled.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.core.broadcast import Broadcast
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.shared import Workspace, drawn

CANDIDATE = r"[A-Za-z0-9+/_\-]{%d,}={0,2}"
#: By default, shorter runs are no candidates.
LEAST_LENGTH = 16
#: Characters looked at on either side of a candidate, and the columns their words are hashed into.
AROUND, WORD_COLUMNS = 40, 32
#: Findings drawn for training, and dictionary words sent to every executor, at most.
TRAINING_FINDINGS, DICTIONARY_WORDS = 50_000, 200_000

CANDIDATES = "array<struct<start:int,end:int,features:array<double>>>"


def kind(char: str) -> int:
    return 0 if char.isdigit() else 1 if char.islower() else 2 if char.isupper() else 3


def word_cover(token: str, words: set[str], longest: int) -> float:
    """Share of the characters that dictionary words cover, taken from the left, longest first."""
    token, at, covered = token.lower(), 0, 0
    while at < len(token):
        n = next((n for n in range(min(longest, len(token) - at), 2, -1) if token[at:at + n] in words), 0)
        covered += n
        at += n or 1
    return covered / len(token)


def candidates(text: str | None, path: str | None, words: set[str], longest: int, pattern: re.Pattern) -> list[dict]:
    """Spans and features of a text's candidates."""
    found = []
    for m in pattern.finditer(text or ""):
        token = m[0]
        kinds = [kind(c) for c in token]
        changes = [0.0] * 16
        for a, b in zip(kinds, kinds[1:]):
            changes[4 * a + b] += 1 / (len(token) - 1)
        near = [0.0] * WORD_COLUMNS
        before, after = text[max(0, m.start() - AROUND):m.start()], text[m.end():m.end() + AROUND]
        for side, part in (("<", before), (">", after)):
            for word in re.findall(r"\w+|[^\w\s]", part.lower())[-3 if side == "<" else 0:][:3]:
                near[zlib.crc32((side + word).encode()) % WORD_COLUMNS] = 1.0
        place = zlib.crc32((path or "").rpartition(".")[2].encode()) % 16
        found.append({"start": m.start(), "end": m.end(), "features": [
            math.log(len(token)), len(set(token)) / len(token), word_cover(token, words, longest), float(place), *changes, *near]})
    return found


def _candidates(shared: Broadcast, least_length: int) -> Column:
    @F.arrow_udf(CANDIDATES)
    def find(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        words = shared.value
        longest = max(map(len, words), default=0)
        pattern = re.compile(CANDIDATE % least_length)
        item = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("features", pa.list_(pa.float64()))])
        for texts, paths in batches:
            yield pa.array([candidates(t, p, words, longest, pattern) for t, p in zip(texts.to_pylist(), paths.to_pylist())], pa.list_(item))

    return find


def find_secrets(docs: DataFrame, labelled: DataFrame, dictionary: Iterable[str], threshold: float = 0.5,
                 least_length: int = LEAST_LENGTH) -> DataFrame:
    """``(doc_id, start, end, probability)`` of the secrets in ``docs`` (doc_id, text, source).

    ``labelled`` holds reviewed findings: text, source, start, end (character
    offsets) and is_secret.  A candidate that overlaps one has its label.
    ``dictionary`` holds ordinary words.  Null texts have no candidates; other
    columns are ignored; repeated rows are reported each.  If all labelled candidates have the same label, so have all
    others; without any, all are reported.  Runs of fewer than ``least_length`` characters are no candidates.
    """
    work = Workspace(docs.sparkSession, "secrets")
    words = {w.lower() for w in dictionary if len(w) >= 3 and w.isalpha()}
    if len(words) > DICTIONARY_WORDS:
        raise ValueError(f"the dictionary has more than {DICTIONARY_WORDS} words")
    scan = _candidates(docs.sparkSession.sparkContext.broadcast(words), least_length)
    share = min(1.0, TRAINING_FINDINGS / max(1, labelled.count()))
    chosen = labelled.where(drawn(F.xxhash64("text", "start"), share))
    known = (chosen.select("start", "end", F.col("is_secret").cast("double").alias("label"), F.explode(scan("text", "source")).alias("c"))
             .where((F.col("c.start") < F.col("end")) & (F.col("start") < F.col("c.end")) & F.col("label").isNotNull()))
    known = work.store(known.select("label", "c.features"))  # the forest reads it again for every level of its trees
    found = docs.select("doc_id", F.explode(scan("text", "source")).alias("c")).select("doc_id", "c.*")
    labels = [r.label for r in known.select("label").distinct().collect()]
    if len(labels) < 2:
        found = found.select("doc_id", "start", "end", F.lit(labels[0] if labels else 1.0).alias("probability"))
        return found.where(F.col("probability") >= threshold)
    forest = RandomForestClassifier(numTrees=24, maxDepth=8, seed=7, featuresCol="vector", labelCol="label")
    model = forest.fit(known.select("label", array_to_vector("features").alias("vector")))
    judged = model.transform(found.select("doc_id", "start", "end", array_to_vector("features").alias("vector")))
    return (judged.select("doc_id", "start", "end", vector_to_array("probability")[1].alias("probability"))
            .where(F.col("probability") >= threshold))
