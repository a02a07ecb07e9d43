"""Per-entity row sequences that never gather one entity into one task.

Indicators such as "mean of the product's previous 20 lines" need every entity's rows in a
total order. ``Window.partitionBy(entity)`` would send all rows of an entity to one task, and a
single product can hold a large share of all sale lines. So long sequences are cut into blocks:

1. **Counts.** The rows of entities longer than a block are counted per date and range of ids (a
   *cell*). Running sums over these counts tell at which position of its entity's sequence a cell starts.
2. **Blocks.** A cell belongs to the block in which it starts. It is also sent to the blocks after
   it whose first rows look back to it. Each long entity is listed with the cells where its blocks begin.
3. **Windows.** Ordinary windows run over each (entity, block). The rows that a block got from the one
   before only serve as its past, and are dropped.

All entities take this one plan; for those that fit into one block it is a plain window by entity.
Which entities are longer is part of the plan too: where there are none, adaptive execution
drops the counts per date, and the list with them.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

POSITION = "_seq_pos"
_CELL, _BLOCK, _HOME, _ENTRY = "_seq_cell", "_seq_block", "_seq_home", "_seq_entry"
#: Most blocks that all entities longer than one are cut into. Blocks grow beyond that, so the list of them,
#: which is broadcast, never holds more than four entries for each.
MOST_BLOCKS = 10_000
#: Steps that find a place among up to 2^STEPS entries.
STEPS = 16


@dataclass(frozen=True)
class Layout:
    """How finely sequences are cut; the results never depend on it."""

    block_rows: int = 2_000_000
    cell_ids: int = 1 << 20


DEFAULT_LAYOUT = Layout()


@dataclass(frozen=True)
class Sequence:
    """Rows of each ``keys`` group in the total order ``order``.

    ``order[0]`` is a date; ``split_by``, if given, is ``order[1]`` and a number, by which days with very
    many rows can be cut. Key columns must not be NULL; callers set such rows aside.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    split_by: str | None = None
    layout: Layout = DEFAULT_LAYOUT


def prior(w: WindowSpec, n: int) -> WindowSpec:
    """The ``n`` rows before the current one."""
    return w.rowsBetween(-n, -1)


def full_prior(agg: Callable[[Column], Column], x: str | Column, w: WindowSpec, n: int) -> Column:
    """``agg`` over the previous ``n`` rows, NULL unless all ``n`` exist and are non-NULL."""
    x = F.col(x) if isinstance(x, str) else x
    frame = prior(w, n)
    return F.when(F.count(x).over(frame) == n, agg(x).over(frame))


def _block_entries(rows: DataFrame, seq: Sequence, halo: int, running: dict[str, Column]) -> DataFrame:
    """For each entity longer than a block: ``_ENTRY``, the cells at which a block or its past begins.

    Each entry has the cell's ``place`` in the order, the first and last block that it goes to, and the number
    of rows and the running sums before it.
    """
    head = seq.order[0]
    counts = rows.groupBy(*seq.keys).agg(F.count(F.lit(1)).alias("total"))
    size = F.greatest(F.lit(seq.layout.block_rows), counts.agg(F.ceil(F.sum("total") / MOST_BLOCKS)).scalar())
    # At most MOST_BLOCKS entities have more rows than a block.
    long = counts.withColumn("size", size).where(F.col("total") > F.col("size"))
    cells = rows.join(F.broadcast(long), list(seq.keys)).groupBy(*seq.keys, "size", head, _CELL).agg(F.count(F.lit(1)).alias("n"), *[F.sum(e).alias(f"sum_{name}") for name, e in running.items()])
    w = Window.partitionBy(*seq.keys).orderBy(head, _CELL)
    earlier = w.rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.withColumn("start", F.coalesce(F.sum("n").over(earlier), F.lit(0))) \
        .select("*", *[F.sum(f"sum_{name}").over(earlier).alias(f"before_{name}") for name in running]) \
        .withColumn("first", F.floor(F.col("start") / F.col("size"))) \
        .withColumn("last", F.floor((F.col("start") + F.col("n") - 1 + halo) / F.col("size")))
    changed = F.coalesce((F.col("first") != F.lag("first").over(w)) | (F.col("last") != F.lag("last").over(w)), F.lit(True))
    entry = F.struct(F.struct(head, _CELL).alias("place"), "first", "last", "start", *[f"before_{name}" for name in running])
    return cells.withColumn("changed", changed).where("changed").groupBy(*seq.keys).agg(F.sort_array(F.collect_list(entry)).alias(_ENTRY))


def _entry_of(place: Column) -> Column:
    """The last entry at or before ``place``, by halving steps."""
    def step(found: Column, exponent: Column) -> Column:
        tried = found + F.call_function("shiftleft", F.lit(1), exponent)
        return F.when((tried <= F.size(_ENTRY)) & (F.get(F.col(_ENTRY), tried - 1)["place"] <= place), tried).otherwise(found)

    return F.get(F.col(_ENTRY), F.aggregate(F.sequence(F.lit(STEPS - 1), F.lit(0)), F.lit(0), step) - 1)


def sequence_windows(df: DataFrame, seq: Sequence, halo: int,
                     build: Callable[[WindowSpec], dict[str, Column]] | None = None,
                     running: dict[str, Column] | None = None) -> DataFrame:
    """Number each group's rows, add running sums and window columns.

    Adds ``POSITION`` (from 0, per ``keys``), the ``running`` sums and the columns of ``build``.
    ``running`` maps a name to an expression; the sum is over the group's rows up to and including this
    one, NULLs skipped (NULL when every value so far is NULL). ``build`` receives a window in the
    group's order and returns columns whose frames reach at most ``halo`` rows back.
    """
    running = running or {}
    cell = F.lit(0) if seq.split_by is None else F.floor(F.col(seq.split_by) / F.lit(seq.layout.cell_ids))
    rows = df.withColumn(_CELL, cell.cast("long"))
    # At most 4 * MOST_BLOCKS entries, whatever the number of rows.
    rows = rows.join(F.broadcast(_block_entries(rows, seq, halo, running)), list(seq.keys), "left")

    place = F.struct(seq.order[0], _CELL)
    rows = rows.withColumn(_ENTRY, F.when(F.col(_ENTRY).isNotNull(), _entry_of(place)))
    first, last = (F.coalesce(F.col(_ENTRY)[c], F.lit(0)) for c in ("first", "last"))
    rows = rows.withColumn(_HOME, first).withColumn(_BLOCK, F.explode(F.sequence(first, last)))

    w = Window.partitionBy(*seq.keys, _BLOCK).orderBy(*seq.order)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # A block's first row, past included, is the first of its entry's cell, so what lies before the entry lies before the block.
    opening = F.first(_ENTRY).over(upto)
    cols = {POSITION: (F.coalesce(opening["start"], F.lit(0)) + F.row_number().over(w) - 1).cast("long")}
    for name, e in running.items():
        inner, outer = F.sum(e).over(upto), opening[f"before_{name}"]
        cols[name] = F.when(outer.isNull(), inner).otherwise(outer + F.coalesce(inner, F.lit(0)))
    cols.update(build(w) if build else {})
    return rows.select("*", *[c.alias(n) for n, c in cols.items()]).where(F.col(_BLOCK) == F.col(_HOME)).drop(_CELL, _ENTRY, _HOME, _BLOCK)
