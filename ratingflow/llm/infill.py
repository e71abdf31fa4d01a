"""Fill-in-the-middle examples: a text is cut in three and its parts are moved, so
that a left-to-right model learns to write what is missing between two ends.

Cuts fall between units, such as characters or words. A text is stored as UTF-8
blocks of a fixed size. A Fenwick tree over them holds how many units and code points
begin in each, so a cut is found by one descent of the tree and a look into one block.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingflow.llm.common import keep_batches_small

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
BLOCK_BYTES = 4096


class TextBlocks:
    """Where the units and code points of a UTF-8 text begin, by block.

    ``unit`` is a pattern over bytes whose matches, from left to right, are the
    units; without one every code point is a unit.
    """

    def __init__(self, text: bytes, unit: re.Pattern[bytes] | None = None, block_bytes: int = BLOCK_BYTES):
        self.text, self.unit, self.block_bytes = text, unit, block_bytes
        self.points = np.frombuffer(text, np.int8) >= -64  # bytes that don't continue a code point
        if unit is None:
            self.begins = self.points
        else:
            self.begins = np.zeros(len(text), bool)
            self.begins[[match.start() for match in unit.finditer(text) if match.end() > match.start()]] = True
        starts = np.arange(0, len(text), block_bytes)
        sums = np.zeros((len(starts) + 1, 2), np.int64)
        for column, marks in enumerate((self.begins, self.points)):
            if text:
                np.cumsum(np.add.reduceat(marks, starts, dtype=np.int64), out=sums[1:, column])
        node = np.arange(len(sums))
        self.tree = sums - sums[node - (node & -node)]
        self.n_units, self.n_points = (int(x) for x in sums[-1])

    def cut(self, units: int) -> tuple[int, int]:
        """The place after so many units, as (bytes, code points) before it. What
        lies between two units belongs to the earlier one."""
        if units >= self.n_units:
            return len(self.text), self.n_points
        if units == 0:
            return 0, 0
        block, points, left = 0, 0, units  # the next unit begins after `left` more
        step = 1 << (len(self.tree).bit_length() - 1)
        while step:
            if block + step < len(self.tree) and self.tree[block + step, 0] <= left:
                block += step
                left -= int(self.tree[block, 0])
                points += int(self.tree[block, 1])
            step >>= 1
        start = block * self.block_bytes
        here = int(np.flatnonzero(self.begins[start:start + self.block_bytes])[left])
        return start + here, points + int(np.count_nonzero(self.points[start:start + here]))


def fill_in_middle(docs: DataFrame, seed: str = "1:", plain_percent: int = 10, suffix_first_percent: int = 20,
                   unit: str | None = None) -> DataFrame:
    """``docs`` with its texts turned into fill-in-the-middle examples.

    Adds ``n`` (units of the text), ``form``, ``prefix_chars`` and ``middle_chars``
    (code points, null if plain) and ``output``:

    * ``psm``: ``<P>`` prefix ``<S>`` suffix ``<M>`` middle
    * ``spm``: ``<S>`` suffix ``<P>`` prefix ``<M>`` middle
    * ``plain``: the text as it is. So are ``plain_percent`` of the texts, empty ones,
      and those that hold a marker themselves.

    ``suffix_first_percent`` of the others are ``spm``. All choices follow from a hash
    of ``seed`` and ``doc_id``, so that they can be repeated; rows that repeat an id get
    the same random numbers, as do all rows without one. Null texts count as empty.
    ``unit`` is a regular expression for what must not be cut, such as ``\\s*\\S+`` for
    words, matched over UTF-8 bytes; by default it is any code point. Existing columns with
    the names of added ones are replaced.
    """
    keep_batches_small(docs.sparkSession)
    pattern = re.compile(unit.encode(), re.DOTALL) if unit else None
    digest = F.sha2(F.concat(F.lit(seed), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    h1, h2, h3, h4 = (F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4))
    text = F.coalesce(F.col("text"), F.lit(""))
    marked = F.lit(False)
    for marker in (PREFIX, SUFFIX, MIDDLE):
        marked = marked | F.contains(text, F.lit(marker))
    form = (F.when((text == "") | marked | (h3 % 100 >= 100 - plain_percent), "plain")
            .when(h4 % 100 < suffix_first_percent, "spm").otherwise("psm"))

    @F.pandas_udf("n long, prefix_chars long, middle_chars long, output string")
    def rearrange(texts: pd.Series, forms: pd.Series, first: pd.Series, second: pd.Series) -> pd.DataFrame:
        rows = [_rearranged(TextBlocks(text, pattern), *choices) for text, *choices in zip(texts, forms, first, second)]
        table = pd.DataFrame(rows, columns=["n", "prefix_chars", "middle_chars", "output"])
        return table.astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    made = docs.withColumn("form", form).withColumn("__made", rearrange(text.cast("binary"), "form", h1, h2))
    return made.withColumns({name: F.col(f"__made.{name}") for name in ("n", "prefix_chars", "middle_chars", "output")}).drop("__made")


def _rearranged(blocks: TextBlocks, form: str, first: int, second: int) -> tuple:
    n, text = blocks.n_units, blocks.text
    if form == "plain":
        return n, None, None, text.decode()
    (start, before), (end, until) = (blocks.cut(units) for units in sorted((first % (n + 1), second % (n + 1))))
    prefix, middle, suffix = text[:start].decode(), text[start:end].decode(), text[end:].decode()
    if form == "psm":
        output = PREFIX + prefix + SUFFIX + suffix + MIDDLE + middle
    else:
        output = SUFFIX + suffix + PREFIX + prefix + MIDDLE + middle
    return n, before, until - before, output


def restored_text(output: Column, form: Column) -> Column:
    """The text that an example was made from, put together from its parts."""
    ends, middle = F.substring_index(output, MIDDLE, 1), F.substring_index(output, MIDDLE, -1)
    between = F.when(form == "psm", SUFFIX).otherwise(PREFIX)
    first = F.substring(F.call_function("substring_index", ends, between, F.lit(1)), 1 + len(PREFIX), 2**31 - 1)
    second = F.call_function("substring_index", ends, between, F.lit(-1))
    return (F.when(form == "plain", output)
            .when(form == "psm", F.concat(first, middle, second))
            .otherwise(F.concat(second, middle, first)))
