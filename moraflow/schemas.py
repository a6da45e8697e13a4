"""Declared schemas of the inputs. Schemas are never inferred."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType, BooleanType, DateType, IntegerType, LongType, ShortType, StringType, StructField,
    StructType, TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


TABLE_SCHEMAS: dict[str, StructType] = {
    "core_sistema": _schema(("cod_sistema", ShortType()), ("nombre", StringType())),
    "core_estado_servicio": _schema(
        ("cod_estado", ShortType()), ("descripcion", StringType()), ("vigente", BooleanType())),
    "master_cliente": _schema(
        ("cod_sistema", ShortType()), ("cod_cliente", LongType()), ("cod_luna", LongType()),
        ("segmento", StringType()), ("fecha_alta", DateType())),
    "master_cuenta": _schema(
        ("cod_sistema", ShortType()), ("cod_cliente", LongType()), ("cod_cuenta", StringType()),
        ("fecha_apertura", DateType())),
    "master_servicio": _schema(
        ("cod_sistema", ShortType()), ("cod_cliente", LongType()), ("cod_cuenta", StringType()),
        ("cod_servicio", StringType()), ("cod_estado", ShortType()), ("telefono", StringType()),
        ("plan", StringType()), ("fecha_alta", DateType())),
    "moroso": _schema(
        ("moroso", LongType()), ("cod_luna", LongType()), ("cartera", StringType()),
        ("fecha_asignacion", DateType())),
    "detalle_moroso": _schema(
        ("detalle_id", LongType()), ("moroso", LongType()), ("descripcion", StringType()),
        ("tipo_detalle", IntegerType()), ("tipo_estado", IntegerType()),
        ("fecha_registro", TimestampNTZType())),
    "servicio_delta_lines": _schema(
        ("path", StringType()), ("run_date", DateType()), ("line_no", IntegerType()),
        ("line", StringType())),
    "debt_archives": _schema(
        ("path", StringType()), ("run_date", DateType()), ("modified", TimestampNTZType()),
        ("length", LongType()), ("content", BinaryType())),
    "landing_listing": _schema(
        ("side", StringType()), ("listed_at", TimestampNTZType()), ("path", StringType()),
        ("file_name", StringType()), ("size_bytes", LongType()), ("modified", TimestampNTZType())),
    "run_log": _schema(
        ("run_id", LongType()), ("run_date", DateType()), ("attempt", IntegerType()),
        ("stage", StringType()), ("mark_seq", IntegerType()), ("ts", TimestampNTZType())),
    "export_activity": _schema(
        ("activity_date", DateType()), ("client_id", IntegerType()), ("line", StringType()),
        ("recorded_at", TimestampNTZType())),
}

SERVICE_COLUMNS = tuple(f.name for f in TABLE_SCHEMAS["master_servicio"].fields)
