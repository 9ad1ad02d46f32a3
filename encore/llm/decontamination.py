"""Documents that contain benchmark items, whole or with a few characters changed.

An item counts as found where at most a given share of its characters is inserted, deleted or
replaced. Cut into one piece more than that number of edits, at least one piece of it must
stand in the text unchanged. One automaton looks for the pieces of all items at once, and each
place that a piece points to is verified with Myers' bit-parallel edit distance.

Benchmark items are a query set: they are sent to the tasks in blocks of a bounded number of
characters, and each block is compared with all documents. The documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.rows import keyed, matched

EDIT_SHARE = 0.08
#: Items of fewer characters may stand inside longer words by chance, so they count only as whole words.
MIN_CHARS = 24
#: Characters of benchmark items that are sent to the tasks at once.
BLOCK_CHARS = 8_000_000


def plain(text: str) -> str:
    """``text`` in lower case with single white-space characters as spaces; positions stay."""
    low = text.lower()
    if len(low) != len(text):
        low = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
    return low.replace("\n", " ").replace("\t", " ").replace("\r", " ").replace("\u00a0", " ")


def pieces(item: str, edits: int) -> list[tuple[int, str]]:
    """(start, piece): ``item`` cut into ``edits + 1`` nearly equal pieces."""
    cuts = [len(item) * i // (edits + 1) for i in range(edits + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:])]


def closest_end(item: str, text: str, anchored: bool = False) -> tuple[int, int]:
    """(edits, end): the fewest edits between ``item`` and a part of ``text``, and where it ends.

    The part may start anywhere, or at the start of the text only if ``anchored``. Among equal
    ones the first end counts. One bit of an integer stands for each character of the item, so a
    character of the text costs a few operations on whole integers.
    """
    size = len(item)
    full, top = (1 << size) - 1, 1 << (size - 1)
    at: dict[str, int] = {}
    for i, c in enumerate(item):
        at[c] = at.get(c, 0) | 1 << i
    up, down, score = full, 0, size
    best = (size, 0)
    for end, c in enumerate(text, 1):
        same = at.get(c, 0)
        level = (((same & up) + up) ^ up) | same | down
        rise = down | (full & ~(level | up))
        fall = up & level
        score += bool(rise & top) - bool(fall & top)
        rise, fall = (rise << 1 | anchored) & full, fall << 1 & full
        carried = same | down
        up = fall | (full & ~(carried | rise))
        down = rise & carried
        if score < best[0]:
            best = (score, end)
    return best


def find_item(item: str, text: str, low: int, high: int, edits: int) -> tuple[int, int, int] | None:
    """(start, end, edits) of the closest part of ``text[low:high]`` to ``item``, if close enough."""
    part = text[low:high]
    exact = part.find(item)
    if exact >= 0:
        return low + exact, low + exact + len(item), 0
    found, end = closest_end(item, part)
    if found > edits:
        return None
    back = part[max(0, end - len(item) - found) : end][::-1]
    return low + end - closest_end(item[::-1], back, anchored=True)[1], low + end, found


def as_whole_words(item: str, text: str, place: tuple[int, int, int], edits: int) -> tuple[int, int, int] | None:
    """``place`` widened to whole words, if it is still close enough to ``item``; scripts without spaces have none."""
    start, end, _ = place
    letter = lambda i: text[i].isalnum() and text[i] < "\u2e80"
    while 0 < start < len(text) and letter(start - 1) and letter(start):
        start -= 1
    while 0 < end < len(text) and letter(end - 1) and letter(end):
        end += 1
        if end - start > len(item) + edits:
            return None
    # More closing marks than edits make sure that both are compared to their ends.
    close = "\0" * (edits + 1)
    found = closest_end(item + close, text[start:end] + close, anchored=True)[0]
    return (start, end, found) if found <= edits else None


def _blocks(benchmark: DataFrame, item_col: str, text_col: str, block_chars: int) -> Iterator[list[tuple]]:
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(text_col).alias("text"))
    items = items.where(F.col("text").rlike(r"[^\s\u00a0]"))
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n = -(-total // block_chars)
    for k in range(n):
        turn = F.pmod(F.xxhash64("item", "text"), F.lit(n)) == k
        block = [(r["item"], plain(r["text"])) for r in items.where(turn).collect()]
        if block := [(item, text if len(text) >= MIN_CHARS else text.strip()) for item, text in block]:
            yield block


def find_items(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    edit_share: float = EDIT_SHARE,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """(id_col, item_col, start, end, edits) for every place where a document holds an item.

    ``start`` and ``end`` count characters of the document. Letter case and the kind of white
    space do not matter. Null and empty documents hold nothing; null and blank items are
    not looked for, and those of fewer than MIN_CHARS characters only as whole words. Repeated rows on either side give repeated results.
    """
    schema = f"id {docs.schema[id_col].dataType.simpleString()}, item string, start long, end long, edits int"
    given = docs.select(F.col(id_col), F.col(text_col))
    sent = docs.sparkSession.sparkContext.broadcast
    found = None
    for block in _blocks(benchmark, item_col, item_text_col, block_chars):
        part = given.mapInArrow(_search(sent(block), edit_share), schema)
        found = part if found is None else found.union(part)
    if found is None:
        found = docs.sparkSession.createDataFrame([], schema)
    item = F.col("item").cast(benchmark.schema[item_col].dataType).alias(item_col)
    return found.select(F.col("id").alias(id_col), item, "start", "end", "edits")


def _search(sent, edit_share: float):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import ahocorasick

        items = [(item, text, int(len(text) * edit_share)) for item, text in sent.value]
        where: dict[str, list[tuple[int, int]]] = {}
        for k, (_, text, edits) in enumerate(items):
            for start, piece in pieces(text, edits):
                where.setdefault(piece, []).append((k, start + len(piece) - 1))
        automaton = ahocorasick.Automaton()
        for piece, uses in where.items():
            automaton.add_word(piece, uses)
        automaton.make_automaton()
        keys = pa.array([x[0] for x in items], pa.string())
        for batch in batches:
            out: list[tuple] = []
            for d, text in enumerate(batch.column(1)):
                low = plain(text.as_py() or "")
                hits = sorted({(k, end - at) for end, uses in automaton.iter(low) for k, at in uses})
                last, done = -1, 0
                for k, start in hits:
                    _, item, edits = items[k]
                    if k == last and start + len(item) - edits <= done:
                        continue  # within the place found before
                    place = find_item(item, low, max(0, start - edits), start + len(item) + edits, edits)
                    if place and len(item) < MIN_CHARS:
                        place = as_whole_words(item, low, place, edits)
                    if place and (k != last or place[0] >= done):
                        last, done = k, place[1]
                        out.append((d, k, *place))
            columns = list(zip(*out)) or [()] * 5
            take = lambda values, i: values.take(pa.array(columns[i], pa.int64()))
            yield pa.record_batch(
                [take(batch.column(0), 0), take(keys, 1), *(pa.array(columns[i], t) for i, t in ((2, pa.int64()), (3, pa.int64()), (4, pa.int32())))],
                ["id", "item", "start", "end", "edits"],
            )

    return rows


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` without the rows whose text holds a benchmark item, whatever their ids."""
    found = find_items(keyed(docs, id_col, text_col), benchmark, "row", "text", **options).select("row").distinct()
    return matched(docs, found, id_col, text_col, "left_anti")
