"""Which saved model is in force, with a way back.

Models are saved to folders of their own. A register is a folder of small
notes, each naming one model; the last note counts. A note appears by a rename
once it is complete, so a reader never sees half a change, and an interrupted
save leaves a folder that no note names. Notes and models are never removed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.operators.model import OutcomeModel
from dugout.sources.sinks import fresh_dir, work_root


class Register:
    """The notes under one name in the session's shared folder."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.folder = spark, f"{work_root(spark)}/dugout/registers/{name}"
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(self.folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _notes(self) -> list[str]:
        if not self._files.exists(self._path(self.folder)):
            return []
        return sorted(n for s in self._files.listStatus(self._path(self.folder)) if (n := s.getPath().getName())[0].isdigit())

    def _read(self, note: str) -> str:
        return self.spark.read.text(f"{self.folder}/{note}").first()[0]

    def history(self) -> list[str]:
        """The models that were in force, the present one last."""
        return [self._read(n) for n in self._notes()]

    def current(self) -> str | None:
        """The folder of the model in force."""
        notes = self._notes()
        return self._read(notes[-1]) if notes else None

    def publish(self, model_path: str) -> str:
        """Put a saved model in force. Of two notes written at once, the greater name counts for all readers."""
        notes = self._notes()
        number = int(notes[-1].split("-")[0]) + 1 if notes else 1
        name = f"{number:08d}-{uuid.uuid4().hex}"
        draft = self._path(f"{self.folder}/_{name}")
        out = self._files.create(draft)
        out.write(bytearray(model_path.encode()))
        out.close()
        if not self._files.rename(draft, self._path(f"{self.folder}/{name}")):
            raise OSError(f"could not publish {model_path} in {self.folder}")
        return model_path

    def undo(self) -> str:
        """Put the model before the present one in force again."""
        history = self.history()
        if len(history) < 2:
            raise ValueError(f"no earlier model in {self.folder}")
        return self.publish(history[-2])


def fingerprint(games: DataFrame) -> str:
    """A name for labelled games that changes with any of them, but not with their order."""
    rows = F.xxhash64("season", "game_key", "label", "tokens").cast("decimal(20,0)")
    r = games.agg(F.count("*").alias("n"), F.coalesce(F.sum(rows), F.lit(0)).alias("sum")).first()
    return f"{r['n']}-{int(r['sum']) % (1 << 64):016x}"


def saved_model(name: str, games: DataFrame, fit: Callable[[DataFrame], OutcomeModel]) -> str:
    """The folder of the model ``name`` fitted on just these games; it is fitted only where none is saved yet."""
    register = Register(games.sparkSession, f"{name}/{fingerprint(games)}")
    return register.current() or register.publish(fit(games).save(fresh_dir(games.sparkSession, f"models/{name}")))
