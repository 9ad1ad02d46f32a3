"""Quality scores for documents from a kernel model over text statistics.

Each whole text is reduced to a few language-independent statistics (shares of letters,
capitals, digits and symbols, word and line shapes, repetition). Random Fourier features
turn a linear model over them into an approximate Gaussian-kernel model: ridge regression on
the quality labels, fitted from normal equations that each partition sums on its own, so the
driver sees one small matrix whatever the number of labelled rows. An isotonic curve, fitted
on labelled rows that the regression has not seen, turns its output into a probability.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.rows import keyed, matched
from encore.llm.tables import written

#: Byte classes whose shares of a text are statistics.
BYTE_CLASSES = (
    bytes(range(ord("a"), ord("z") + 1)),
    bytes(range(ord("A"), ord("Z") + 1)),
    bytes(range(128, 256)),
    b"0123456789",
    b" ",
    b"\t\n\r\f\v",
    b".",
    b",;:'\"-()",
    b"!?",
    b"#$%&*@^~`",
    b"|/\\<>=+_[]{}",
)
N_STATISTICS = len(BYTE_CLASSES) + 10

#: Number of random Fourier features, and the kernel's width in standard deviations.
FEATURES = 384
WIDTH = 4.0
RIDGE = 1e-3
SEED = 7
#: At most about this many labelled rows are used to fit a model.
MAX_LABELLED = 400_000
#: The output of the regression is calibrated over this many equal steps.
STEPS = 2_000
ACCEPT = 0.7


def _class_matrix() -> np.ndarray:
    member = np.zeros((256, len(BYTE_CLASSES)))
    for k, chars in enumerate(BYTE_CLASSES):
        member[list(chars), k] = 1
    return member


CLASS_MATRIX = _class_matrix()


def text_statistics(text: str | None) -> list[float]:
    """The statistics of one whole text; all zero for a null text or one of white space only."""
    words = (text or "").split()
    if not words:
        return [0.0] * N_STATISTICS
    raw = text.encode("utf-8", "surrogatepass")
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256) @ CLASS_MATRIX
    n, lines = len(words), text.split("\n")
    lengths = np.fromiter(map(len, words), np.float64, n)
    packed = len(zlib.compress(raw, 1))
    letters = counts[0] + counts[1]
    return [
        *(counts / len(raw)).tolist(),
        float(np.log1p(n)),
        float(np.log1p(len(lines))),
        float(lengths.mean()),
        float(lengths.std()),
        len(set(words)) / n,
        float(np.log(len(set(words))) / np.log(n + 1)),
        packed / len(raw),
        float(counts[1] / max(letters, 1)),
        float(np.log1p(n / len(lines))),
        len(set(lines)) / len(lines),
    ]


def document_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, stats): the statistics of every document; an empty text has zeros throughout."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stats = np.array([text_statistics(x.as_py()) for x in batch.column(1)], np.float32)
            stats = stats.reshape(-1, N_STATISTICS)
            ends = np.arange(0, stats.size + 1, N_STATISTICS, dtype=np.int32)
            yield pa.record_batch(
                [batch.column(0), pa.ListArray.from_arrays(pa.array(ends), pa.array(stats.ravel()))], ["id", "stats"]
            )

    given = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return given.mapInArrow(rows, f"id {given.schema['id'].dataType.simpleString()}, stats array<float>")


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, N_STATISTICS).astype(np.float64)


@dataclass
class QualityModel:
    """Standardization, random projection, ridge weights and calibration curve."""

    mean: np.ndarray
    scale: np.ndarray
    projection: np.ndarray
    phase: np.ndarray
    weights: np.ndarray
    curve: tuple[np.ndarray, np.ndarray]

    def features(self, stats: np.ndarray) -> np.ndarray:
        x = np.clip((stats - self.mean) / self.scale, -8, 8)
        waves = np.cos(x @ self.projection + self.phase) * np.sqrt(2 / len(self.phase))
        return np.hstack([waves, np.ones((len(x), 1))])

    def raw(self, stats: np.ndarray) -> np.ndarray:
        return self.features(stats) @ self.weights

    def score(self, stats: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(stats), *self.curve)


def _normal_equations(labelled: DataFrame, model: QualityModel) -> np.ndarray:
    """The sum over all rows of z z' for z = (features, label), added up on the executors."""
    size = len(model.phase) + 2

    def per_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            z = np.column_stack([model.features(_matrix(batch.column(0))), batch.column(1).to_numpy()])
            total += z.T @ z
        yield pa.record_batch([pa.array([total.tobytes()], pa.binary())], ["sums"])

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size * size)
        for batch in batches:
            for x in batch.column(0):
                total += np.frombuffer(x.as_py())
        yield pa.record_batch([pa.array([total.tobytes()], pa.binary())], ["sums"])

    sums = labelled.select("stats", "label").mapInArrow(per_partition, "sums binary")
    found = sums.repartition(1).mapInArrow(added, "sums binary").first()
    return np.frombuffer(found["sums"]).reshape(size, size)


def isotonic_curve(x: np.ndarray, positives: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An increasing curve through the pooled shares of positives over increasing ``x``.

    Neighbouring steps are pooled until the shares increase. The curve runs from 0 to 1 a unit
    beyond both ends and is linear between the pools' centres, so it keeps the order of scores.
    """
    pools: list[list[float]] = []
    for at, p, n in zip(x, positives, counts):
        pools.append([at * n, p, n])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    centres = [s / n for s, _, n in pools]
    shares = [(p + 0.01) / (n + 0.02) for _, p, n in pools]
    low, high = (centres[0], centres[-1]) if pools else (0.0, 1.0)
    shares = np.maximum.accumulate([0.0, *shares, 1.0])
    return np.array([low - 1, *centres, high + 1]), shares


def fit_quality_model(
    stats: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED, features: int = FEATURES
) -> QualityModel:
    """Fit a model on (id, stats) joined with ``labels`` (id, label), labels being 0 or 1.

    Three quarters of the labelled rows fit the regression and the rest the calibration, split
    by a hash of the id. Where there are more than ``max_labelled`` labelled rows, a hash of the
    id picks about that many. Rows with a null label or id are left out. Without any labelled
    row every score is one half.
    """
    rows = stats.join(labels.dropna().select("id", F.col("label").cast("double").alias("label")), "id")
    turn = F.pmod(F.xxhash64("id", F.lit("labelled")), F.lit(1 << 30))
    count = labels.count()
    if count > max_labelled:
        rows = rows.where(turn < int((1 << 30) * max_labelled / count))
    rows = written(rows.select("id", "stats", "label"), "labelled-statistics")
    held = F.pmod(F.xxhash64("id", F.lit("calibration")), F.lit(4)) == 0

    moments = rows.agg(
        F.count("*").alias("n"),
        *[F.avg(F.col("stats")[i]).alias(f"m{i}") for i in range(N_STATISTICS)],
        *[F.stddev_pop(F.col("stats")[i]).alias(f"s{i}") for i in range(N_STATISTICS)],
    ).first()
    draw = np.random.default_rng(SEED)
    model = QualityModel(
        np.array([moments[f"m{i}"] or 0.0 for i in range(N_STATISTICS)]),
        np.array([max(moments[f"s{i}"] or 0.0, 1e-3) for i in range(N_STATISTICS)]),
        draw.normal(0, 1 / WIDTH, (N_STATISTICS, features)),
        draw.uniform(0, 2 * np.pi, features),
        np.zeros(features + 1),
        (np.array([-1.0, 1.0]), np.array([0.0, 1.0])),
    )
    if not moments["n"]:
        return model
    sums = _normal_equations(rows.where(~held), model)
    penalty = np.eye(features + 1) * RIDGE * max(sums[-2, -2], 1.0) / features
    model.weights = np.linalg.solve(sums[:-1, :-1] + penalty, sums[:-1, -1])

    def steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = np.clip(np.rint(model.raw(_matrix(batch.column(0))) * STEPS / 2), -STEPS, STEPS).astype(np.int32)
            yield pa.record_batch([pa.array(at), batch.column(1)], ["step", "label"])

    seen = rows.select("stats", "label").where(held).mapInArrow(steps, "step int, label double")
    table = seen.groupBy("step").agg(F.sum("label").alias("p"), F.count("*").alias("n")).orderBy("step").collect()
    if table:
        model.curve = isotonic_curve(*(np.array([float(r[k]) for r in table]) for k in ("step", "p", "n")))
        model.curve = (model.curve[0] * 2 / STEPS, model.curve[1])
        model.curve[0][0], model.curve[0][-1] = min(-1.0, model.curve[0][1] - 1), max(2.0, model.curve[0][-2] + 1)
    return model


def quality_scores(stats: DataFrame, model: QualityModel) -> DataFrame:
    """(id, score) for every row of (id, stats): the likelihood, 0 to 1, of the label 1."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch.column(0), pa.array(model.score(_matrix(batch.column(1))))], ["id", "score"])

    return stats.select("id", "stats").mapInArrow(rows, f"id {stats.schema['id'].dataType.simpleString()}, score double")


def score_documents(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality"
) -> DataFrame:
    """(id_col, score) of every document by a model fitted on ``labels`` (id_col, label_col).

    Only the text enters a score. Null and empty texts are scored like any other, by statistics
    that are all zero; repeated rows give repeated rows; an empty table gives an empty result.
    """
    stats = written(document_statistics(docs, id_col, text_col), "document-statistics")
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"))
    return quality_scores(stats, fit_quality_model(stats, known)).withColumnRenamed("id", id_col)


def keep_accepted(
    docs: DataFrame,
    labels: DataFrame,
    accept: float = ACCEPT,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> DataFrame:
    """``docs`` without the rows whose text scores below ``accept``, whatever their ids."""
    stats = written(document_statistics(keyed(docs, id_col, text_col), "row"), "document-statistics")
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"))
    model = fit_quality_model(stats.select("id.id", "stats"), known)
    rejected = quality_scores(stats, model).where(F.col("score") < accept).select(F.col("id").alias("row")).distinct()
    return matched(docs, rejected, id_col, text_col, "left_anti")
