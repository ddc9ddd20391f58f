"""A reproducible global shuffle into equal shards, using a Feistel permutation of the row numbers.

The permutation is a keyed cipher on the integers below the row count (Black and Rogaway, "Ciphers with
Arbitrary Finite Domains", 2002). The seed and the row count are enough to compute a row's shard and
slot, or the row in any slot, without a lookup table.
"""

from collections.abc import Callable
from dataclasses import dataclass
from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    call_function,
    col,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from larder.llm.columns import bind_once
from larder.llm.ordering import with_row_numbers

FEISTEL_ROUNDS = 6


@dataclass(frozen=True)
class Permutation:
    """A pseudo-random bijection of the integers 0 to ``size`` - 1."""

    size: int
    seed: int = 0

    def forward(self, row_number: Column) -> Column:
        """Map a row number to its shuffled position."""
        return self._walk(row_number, lambda value: self._cipher(value, 1))

    def backward(self, position: Column) -> Column:
        """Map a shuffled position back to its row number."""
        return self._walk(position, lambda value: self._cipher(value, -1))

    @property
    def _sides(self) -> tuple[int, int]:
        """The moduli of the cipher's two halves. Their product exceeds ``size`` by at most its square root."""
        right_modulus = isqrt(self.size) + 1
        return max(-(-self.size // right_modulus), 1), right_modulus

    def _cipher(self, value: Column, direction: int) -> Column:
        moduli = self._sides
        halves = [call_function("div", value, lit(moduli[1])), value % moduli[1]]
        for round_index in range(FEISTEL_ROUNDS)[::direction]:
            active = round_index % 2
            shift = pmod(
                xxhash64(lit(self.seed), lit(round_index), halves[1 - active]),
                moduli[active],
            )
            halves[active] = pmod(halves[active] + direction * shift, moduli[active])
        return halves[0] * moduli[1] + halves[1]

    def _walk(self, start: Column, cipher: Callable[[Column], Column]) -> Column:
        """Apply the cipher until the value is below ``size`` again (cycle walking).

        No out-of-range value is visited twice, so their count bounds both the iterations and the rows that need them.
        """
        left_modulus, right_modulus = self._sides
        steps = array_repeat(lit(0), left_modulus * right_modulus - self.size)

        def step(value: Column, _: Column) -> Column:
            return when(value < self.size, value).otherwise(cipher(value))

        def cycle_walk(initial: Column) -> Column:
            return when(initial < self.size, initial).otherwise(
                aggregate(steps, initial, step)
            )

        return bind_once(bind_once(start.cast("long"), cipher), cycle_walk)


def assign_shards(documents: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` and ``slot``. Shard sizes differ by at most one row, and slots are contiguous from 0.

    Rows are numbered by ``doc_id``, nulls first, with ties broken by a hash of the whole row, so the result does
    not depend on the input's physical layout. Every row gets its own slot, including duplicate, null, empty and
    very long ones. Empty input gives empty output, and existing ``shard`` or ``slot`` columns are overwritten.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard")
    row_hash = xxhash64(struct("*").cast("string"))
    keyed = documents.select(
        struct("*").alias("row"), "doc_id", row_hash.alias("content")
    )
    numbered, n_rows = with_row_numbers(keyed, ["doc_id", "content"], "number")
    permuted = numbered.select(
        "row", Permutation(n_rows, seed).forward(col("number")).alias("position")
    )
    shard = (col("position") % n_shards).cast("int")
    slot = call_function("div", col("position"), lit(n_shards))
    return permuted.select(
        col("row").withField("shard", shard).withField("slot", slot).alias("row")
    ).select("row.*")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to new ``shard=N`` partitions whose files, sorted by name, are in slot order.

    Large shards are split across multiple tasks.
    """
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path, compression="zstd")
