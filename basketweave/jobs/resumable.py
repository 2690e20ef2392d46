"""A checkpointed mining job that can be interrupted at any point and resumed."""

import hashlib
import json
from collections.abc import Iterator, Sequence
from itertools import count, islice

from pyspark.sql import DataFrame, SparkSession

from basketweave.operators.baskets import Baskets
from basketweave.operators.mining import Miner, MiningStep, stage_frontier
from basketweave.operators.supports import Share, AggregationSpec
from basketweave.sources.durable import WriteOnceTableStore


class ResumableMining:
    """Mines a Parquet table in steps, saving each under ``checkpoint_dir`` before the next starts.

    The steps are building the baskets, each mining step, and publishing the itemsets. Checkpoints
    are keyed by a hash of the parameters and the input files' paths, sizes and modification times,
    so they are never reused for different parameters or data.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_path: str,
        key: Sequence[str],
        item: str,
        min_support: int | Share,
        checkpoint_dir: str,
    ):
        self._spark = spark
        self._input_path = input_path
        self._key = list(key)
        self._item = item
        self._min_support = min_support
        self._parameters = {
            "input_path": input_path,
            "input_files": _file_signature(spark, input_path),
            "key": self._key,
            "item": item,
            "min_support": repr(min_support),
        }
        digest = hashlib.sha256(json.dumps(self._parameters).encode()).hexdigest()
        self._saved = WriteOnceTableStore(spark, f"{checkpoint_dir}/{digest[:32]}")

    def run(self, max_steps: int | None = None) -> list[str]:
        """Run the pending steps, up to ``max_steps`` if given, and return their names."""
        return list(islice(self._open_steps(), max_steps))

    def published(self) -> DataFrame | None:
        """Return the table of ``items`` and ``support``, or None if the job has not finished."""
        return self._saved.load("itemsets") if "itemsets" in self._saved else None

    def _open_steps(self) -> Iterator[str]:
        if "itemsets" in self._saved:
            return
        if "baskets" not in self._saved:
            self._save_baskets()
            yield "baskets"

        result_tables = []
        for step_num in count(1):
            result_tables.append(f"found-{step_num}")
            if result_tables[-1] not in self._saved:
                self._save_step(step_num, self._compute_step(step_num))
                yield result_tables[-1]
            if self._saved.notes(result_tables[-1])["final"]:
                break

        self._save("itemsets", self._saved.load(*result_tables))
        yield "itemsets"

    def _save_baskets(self) -> None:
        df = self._spark.read.parquet(self._input_path)
        baskets = Baskets.from_rows(df, self._key, self._item, materialise=False)
        if baskets.wide is not None:
            self._save("wide-baskets", baskets.wide)
        self._save("baskets", baskets.narrow, has_wide=baskets.wide is not None)

    def _compute_step(self, step_num: int) -> MiningStep:
        miner = Miner(AggregationSpec())
        if step_num > 1:
            frontier = stage_frontier(self._saved.load(f"frontier-{step_num - 1}"))
            return miner.next_step(
                frontier, self._saved.notes(f"found-{step_num - 1}")["level"]
            )
        has_wide = self._saved.notes("baskets")["has_wide"]
        wide = self._saved.load("wide-baskets") if has_wide else None
        baskets = Baskets(self._key, self._saved.load("baskets"), wide)
        return miner.first_step(baskets, self._min_support)

    def _save_step(self, step_num: int, step: MiningStep) -> None:
        # Save the itemsets last because they act as the step's completion marker.
        if step.frontier is not None:
            self._save(f"frontier-{step_num}", step.frontier.df)
        self._save(
            f"found-{step_num}",
            step.found,
            level=step.level,
            final=step.frontier is None,
        )

    def _save(self, table_name: str, df: DataFrame, **metadata: object) -> None:
        self._saved.save(table_name, df, parameters=self._parameters, **metadata)


def _file_signature(spark: SparkSession, path: str) -> int | None:
    """Hash the file paths, sizes and modification times under ``path`` without reading content."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return files.selectExpr(
        "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()[0]
