"""Extension points: user normalizers, user dataset formats and user message types.

* A **normalizer** is a pure mapping from the columns of a staged row to the
  ``data`` struct of one message type, registered under an id.  Registering an
  id twice or asking for an unknown id raises.  Because a normalizer returns a
  native ``Column``, it runs inside whole-stage code generation like the
  built-in ones.
* A **dataset format** bundles detection (a per-root flag over the file
  listing), discovery (one row per sequence), a topic map (topic -> type and
  normalizer id) and a reader that returns the staged rows.  The generic job
  fans the staged rows out to every topic of the map in one pass.
* A **message type** declares fields with nullability, element type and an
  optional fixed length; it yields the Spark struct type and one check
  expression per rule, so any table can be audited against it in one scan.
  Nested types are compared field by field.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from sensorlake.schemas import ONTOLOGY

Normalizer = Callable[[], Column]


@dataclass
class NormalizerRegistry:
    """Normalizers by id, each with the message type it produces."""

    entries: dict[str, tuple[str, Normalizer]] = field(default_factory=dict)

    def register(self, adapter_id: str, ontology: str, build: Normalizer) -> None:
        if adapter_id in self.entries:
            raise ValueError(f"normalizer '{adapter_id}' is already registered")
        if ontology not in ONTOLOGY:
            raise ValueError(f"unknown message type '{ontology}'")
        self.entries[adapter_id] = (ontology, build)

    def get(self, adapter_id: str) -> tuple[str, Normalizer]:
        if adapter_id not in self.entries:
            raise KeyError(f"no normalizer registered under '{adapter_id}'")
        return self.entries[adapter_id]

    def ids(self) -> list[str]:
        return sorted(self.entries)


def apply_normalizer(
    registry: NormalizerRegistry, adapter_id: str, staged: DataFrame, topic: str, keys: list[str] | None = None
) -> DataFrame:
    """Messages of ``topic``: ``sequence_name, topic, msg_index, timestamp_ns, data`` cast to the registered type."""
    ontology, build = registry.get(adapter_id)
    keys = keys or ["sequence_name", "msg_index", "timestamp_ns"]
    return staged.select(
        "sequence_name",
        F.lit(topic).alias("topic"),
        *[k for k in keys if k != "sequence_name"],
        build().cast(ONTOLOGY[ontology]).alias("data"),
    )


@dataclass
class DatasetFormat:
    """A pluggable dataset format.

    ``detect(files)`` returns ``root, matches``; ``discover(tables)`` returns
    ``sequence_name, source_path``; ``read(tables)`` returns staged rows with
    ``sequence_name, msg_index, timestamp_ns`` and the source columns; the
    topic map names, per topic, the normalizer id to apply.
    """

    dataset_id: str
    detect: Callable[[DataFrame], DataFrame]
    discover: Callable[[dict[str, DataFrame]], DataFrame]
    read: Callable[[dict[str, DataFrame]], DataFrame]
    topics: dict[str, str]


def run_format(fmt: DatasetFormat, registry: NormalizerRegistry, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Messages per type of every topic of a format, of the sequences it discovers in the roots it detects.

    All topics of a type come from one pass over the staged rows.
    ``tables`` holds ``recording_files`` and whatever the format reads.
    """
    files = tables["recording_files"]
    roots = fmt.detect(files).where("matches").select("root")
    listed = files.join(roots, "root", "left_semi").select(F.col("path").alias("source_path"))
    found = fmt.discover(tables).join(listed, "source_path", "left_semi").select("sequence_name")
    staged = fmt.read(tables).join(found, "sequence_name", "left_semi")
    topics: dict[str, list[Column]] = {}
    for topic, adapter_id in fmt.topics.items():
        ontology, build = registry.get(adapter_id)
        message = F.struct(F.lit(topic).alias("topic"), build().cast(ONTOLOGY[ontology]).alias("data"))
        topics.setdefault(ontology, []).append(message)
    keys = ["sequence_name", "msg_index", "timestamp_ns"]
    return {
        ontology: staged.select(*keys, F.inline(F.array(*entries))).select("sequence_name", "topic", "msg_index", "timestamp_ns", "data")
        for ontology, entries in topics.items()
    }


@dataclass
class FieldSpec:
    """One field of a user message type."""

    name: str
    data_type: DataType
    nullable: bool = True
    length: int | None = None
    min_value: float | None = None
    max_value: float | None = None


@dataclass
class MessageType:
    """A user message type: its fields and the rules they must satisfy."""

    name: str
    fields: list[FieldSpec]

    def struct(self) -> StructType:
        return StructType([StructField(f.name, f.data_type, f.nullable) for f in self.fields])

    def rules(self, data: Column, given: StructType | None = None) -> dict[str, Column]:
        """Rule name -> a boolean column that is true where the row breaks the rule.

        With the ``given`` type of the data, every row breaks a rule for each place whose type
        differs.  The other rules of such a field are left out, as its values can't be judged.
        """
        if given is not None:
            wrong = {f.name: type_differences(given[f.name].dataType if f.name in given.names else None, f.data_type, f.name) for f in self.fields}
            sound = MessageType(self.name, [f for f in self.fields if not wrong[f.name]])
            return {text: F.lit(True) for found in wrong.values() for text in found} | sound.rules(data)
        out: dict[str, Column] = {}
        for f in self.fields:
            v = data[f.name]
            if not f.nullable:
                out[f"{f.name}: not null"] = v.isNull()
            if f.length is not None and isinstance(f.data_type, ArrayType):
                out[f"{f.name}: length {f.length}"] = v.isNotNull() & (F.size(v) != f.length)
            if f.min_value is not None or f.max_value is not None:
                lo = F.lit(f.min_value) if f.min_value is not None else None
                hi = F.lit(f.max_value) if f.max_value is not None else None
                if isinstance(f.data_type, ArrayType):
                    bad = F.exists(v, lambda x: (x < lo if lo is not None else F.lit(False)) | (x > hi if hi is not None else F.lit(False)))
                else:
                    bad = (v < lo if lo is not None else F.lit(False)) | (v > hi if hi is not None else F.lit(False))
                out[f"{f.name}: range"] = F.coalesce(bad, F.lit(False))
        return out


def type_differences(given: DataType | None, wanted: DataType, place: str) -> list[str]:
    """Places within a nested type where ``given`` isn't as ``wanted``; ``None`` stands for a missing field.

    Further fields of ``given`` and nullability don't matter.
    """
    if isinstance(given, StructType) and isinstance(wanted, StructType):
        types = {f.name: f.dataType for f in given}
        return [text for f in wanted for text in type_differences(types.get(f.name), f.dataType, f"{place}.{f.name}")]
    if isinstance(given, ArrayType) and isinstance(wanted, ArrayType):
        return type_differences(given.elementType, wanted.elementType, f"{place}[]")
    if given is None:
        return [f"{place}: missing"]
    return [] if given == wanted else [f"{place}: {wanted.simpleString()}, not {given.simpleString()}"]


def broken_rows(table: DataFrame, message_type: MessageType, data_col: str = "data") -> DataFrame:
    """Rows that break a rule of the message type, with the names of all ``broken`` rules."""
    rules = message_type.rules(F.col(data_col), table.schema[data_col].dataType)
    broken = F.array_compact(F.array(*[F.when(bad, F.lit(name)) for name, bad in rules.items()]))
    return table.withColumn("broken", broken).where(F.size("broken") > 0)


def check_table(table: DataFrame, message_type: MessageType, data_col: str = "data", by: list[str] | None = None) -> DataFrame:
    """Rows checked and rule violations of a table against a message type, in one aggregate.

    Returns ``[by...,] rule, checked, violations`` with one row per rule.
    """
    rules = message_type.rules(F.col(data_col), table.schema[data_col].dataType)
    by = by or []
    aggs = [F.count(F.lit(1)).alias("checked")] + [
        F.count(F.when(bad, F.lit(1))).alias(f"r{i}") for i, bad in enumerate(rules.values())
    ]
    counted = table.groupBy(*by).agg(*aggs)
    entries = F.array(
        *[F.struct(F.lit(name).alias("rule"), F.col(f"r{i}").alias("violations")) for i, name in enumerate(rules)]
    )
    return counted.select(*by, "checked", F.inline(entries)).select(*by, "rule", "checked", "violations")
