"""A hand-built set of tables for the contact rules, with the edge rows spelled out."""

import datetime as dt

from moraflow.operators.cascade import restamp_contacts
from moraflow.operators.matching import phone_pair_flags, qualified_service_lines

D = dt.date(2020, 1, 1)
T = dt.datetime(2020, 1, 1)


def tables(spark):
    systems = spark.createDataFrame([(1, "S")], "cod_sistema smallint, nombre string")
    states = spark.createDataFrame([(20, "SUSP", True), (30, "BAJA", True), (10, "ACT", True)],
                                   "cod_estado smallint, descripcion string, vigente boolean")
    customers = spark.createDataFrame([(1, 100, 50, "x", D), (1, 101, 60, "x", D), (1, 102, 70, "x", D)],
                                      "cod_sistema smallint, cod_cliente bigint, cod_luna bigint, segmento string, fecha_alta date")
    accounts = spark.createDataFrame([(1, 100, "C1", D), (1, 101, "C2", D), (1, 102, "C3", D)],
                                     "cod_sistema smallint, cod_cliente bigint, cod_cuenta string, fecha_apertura date")
    services = spark.createDataFrame([
        (1, 100, "C1 ", "S1", 20, "911111111 ", "p", D),   # trailing spaces on account and phone
        (1, 101, "C2", "S2", 30, "922222222", "p", D),
        (1, 101, "C2", "S3", 10, "922222222", "p", D),     # same phone in a second group
        (1, 102, "C3", "S4", 20, "933333333", "p", D),
        (1, 100, "C9", "S5", 20, "944444444", "p", D),     # account missing: supplies nothing
        (1, 100, "C1", "S6", 25, "955555555", "p", D),     # state not in the state table
    ], "cod_sistema smallint, cod_cliente bigint, cod_cuenta string, cod_servicio string, cod_estado smallint, telefono string, plan string, fecha_alta date")
    debtors = spark.createDataFrame([
        (1, 50, "c", D), (993623, 60, "c", D), (2, 60, "c", D),  # excluded debtor sharing link 60
        (988348, 70, "c", D),                                    # excluded debtor alone on link 70
    ], "moroso bigint, cod_luna bigint, cartera string, fecha_asignacion date")
    contacts = spark.createDataFrame([
        (1, 1, " 0911111111", 1, 3, T),      # prefix and spaces: matches link 50 -> 7
        (2, 1, "911111111", 2, 3, T),        # not a phone contact: unchanged
        (3, 993623, "#922222222", 1, 2, T),  # excluded, shared link 60: 8 then 6 -> protected 2 stays
        (4, 993623, "922222222", 1, 1, T),   # excluded, shared link: 1 -> 8 -> 6
        (5, 988348, "933333333", 1, 1, T),   # excluded, alone on link 70: unchanged
        (6, 777, "911111111", 1, 1, T),      # debtor unknown: unchanged
        (7, 1, "944444444", 1, 1, T),        # missing account: unchanged
        (8, 1, "955555555", 1, 1, T),        # unknown state: unchanged
        (9, 1, "911111111", 1, None, T),     # null status never changes
        (4, 993623, "922222222", 1, 1, T),   # an exact repeat
    ], "detalle_id bigint, moroso bigint, descripcion string, tipo_detalle int, tipo_estado int, fecha_registro timestamp_ntz")
    return systems, states, customers, accounts, services, debtors, contacts


def test_cascade_edge_rows(spark):
    systems, states, customers, accounts, services, debtors, contacts = tables(spark)
    qualified = qualified_service_lines(debtors, customers, systems, accounts, services, states)
    result = restamp_contacts(contacts, debtors, phone_pair_flags(qualified))
    got = {r["detalle_id"]: (r["status_before"], r["status_after"], r["copies"]) for r in result.collect()}
    assert got == {1: (3, 7, 1), 2: (3, 3, 1), 3: (2, 2, 1), 4: (1, 6, 2), 5: (1, 1, 1), 6: (1, 1, 1),
                   7: (1, 1, 1), 8: (1, 1, 1), 9: (None, None, 1)}
