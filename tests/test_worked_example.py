"""End-to-end tests on a ten-customer portfolio in CSV format. Inputs and expected results come from FIXTURES.md."""

import json
from datetime import date
from textwrap import dedent

import pytest

from cardlake.analytics import jobs as analytics
from cardlake.integration import jobs as integration
from cardlake.plans import jobs as plans
from cardlake.rules import jobs as rules
from cardlake.sources.tables import read_table
from tests.support import assert_rows_equal, read_published_lines

# CSV contents by table name. transactions_anomalies is a sample feed with intentional data quality issues.
CSV_FILES = {
    "customers": """
        customer_id,full_name,segment,register_date
        1,Cliente 1,Bronze,2024-01-01
        2,Cliente 2,Gold,2024-01-02
        3,Cliente 3,Bronze,2024-01-03
        4,Cliente 4,Bronze,2024-01-04
        5,Cliente 5,Gold,2024-01-05
        6,Cliente 6,Silver,2024-01-06
        7,Cliente 7,Bronze,2024-01-07
        8,Cliente 8,Silver,2024-01-08
        9,Cliente 9,Bronze,2024-01-09
        10,Cliente 10,Silver,2024-01-10
    """,
    "cards": """
        card_id,customer_id,card_type,status
        1001,1,Mastercard,Active
        1002,2,Visa,Active
        1003,3,Visa,Active
        1004,4,Mastercard,Blocked
        1005,5,Mastercard,Active
        1006,6,Mastercard,Blocked
        1007,7,Visa,Active
        1008,8,Visa,Active
        1009,9,Visa,Blocked
        1010,10,Mastercard,Active
    """,
    "transactions": """
        tx_id,card_id,amount,tx_date
        5001,1006,349,2024-02-01
        5002,1010,105,2024-02-02
        5003,1003,20,2024-02-03
        5004,1001,306,2024-02-04
        5005,1001,351,2024-02-05
        5006,1004,102,2024-02-06
        5007,1008,282,2024-02-07
        5008,1004,381,2024-02-08
        5009,1008,14,2024-02-09
        5010,1005,274,2024-02-10
        5011,1001,43,2024-02-11
        5012,1010,93,2024-02-12
        5013,1008,291,2024-02-13
        5014,1002,278,2024-02-14
        5015,1001,438,2024-02-15
        5016,1009,208,2024-02-16
        5017,1005,341,2024-02-17
        5018,1002,56,2024-02-18
        5019,1008,383,2024-02-19
        5020,1009,381,2024-02-20
        5021,1007,471,2024-02-21
        5022,1002,461,2024-02-22
        5023,1005,19,2024-02-23
        5024,1007,142,2024-02-24
        5025,1003,154,2024-02-25
        5026,1006,62,2024-02-26
        5027,1009,280,2024-02-27
        5028,1006,499,2024-02-28
        5029,1008,128,2024-02-29
        5030,1005,490,2024-03-01
    """,
    "cards_processor_a": """
        card_id_a,customer_id,card_type_a,status_a
        A1001,1,GOLD_A,ACTIVE_A
        A1002,2,SILVER_A,BLOCKED_A
        A1003,3,BRONZE_A,ACTIVE_A
        A1004,4,GOLD_A,ACTIVE_A
        A1005,5,SILVER_A,BLOCKED_A
    """,
    "cards_processor_b": """
        card_id_b,customer_id,card_type_b,status_b
        B2001,1,GOLD_B,ENABLED_B
        B2002,2,SILVER_B,DISABLED_B
        B2003,3,GOLD_B,ENABLED_B
        B2004,6,BRONZE_B,ENABLED_B
        B2005,7,SILVER_B,DISABLED_B
    """,
    "equivalence_table_extended": """
        attribute,value_processor_a,value_processor_b,value_standard
        card_type,GOLD_A,GOLD_B,GOLD
        card_type,SILVER_A,SILVER_B,SILVER
        card_type,BRONZE_A,BRONZE_B,BRONZE
        status,ACTIVE_A,ENABLED_B,ACTIVE
        status,BLOCKED_A,DISABLED_B,BLOCKED
    """,
    "financial_rules": """
        processor,card_type_raw,interest_rate,commission,insurance_fee
        A,GOLD_A,0.029,12.5,5.0
        A,SILVER_A,0.035,10.0,4.0
        A,BRONZE_A,0.042,8.5,3.5
        B,GOLD_B,0.028,11.5,4.5
        B,SILVER_B,0.034,9.25,3.75
        B,BRONZE_B,0.04,8.0,3.25
    """,
    "transactions_anomalies": """
        tx_id,card_id,amount,tx_date,extra_column
        9001,X9999,50,2028-05-02,unexpected
        9002,A1001,50,,
        9003,B2003,-20,,
        9004,B2003,-20,,unexpected
        9005,,-20,2023-01-10,
        9006,A1001,50,,misc
        9007,,-5,2028-05-02,misc
        9008,A1001,,2024-13-01,misc
        9009,A1001,-5,,unexpected
        9010,A1002,1000,2024-13-01,
        9011,X9999,-20,,
        9012,A1001,-20,2024-13-01,unexpected
        9013,,-20,2028-05-02,
        9014,A1002,,,
        9015,A1001,,2028-05-02,misc
        9016,,1000,2028-05-02,
        9017,A1002,-20,,unexpected
        9018,A1002,,2023-01-10,unexpected
        9019,B2003,50,2023-01-10,misc
        9020,X9999,,,
    """,
}


@pytest.fixture(scope="module")
def csv_dir(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("portfolio")
    for name, text in CSV_FILES.items():
        (folder / f"{name}.csv").write_text(dedent(text).lstrip())
    return str(folder)


def test_ordered_reports(spark, csv_dir):
    assert analytics.customers_by_segment(spark, csv_dir).collect() == [
        ("Bronze", 5),
        ("Gold", 2),
        ("Silver", 3),
    ]
    assert analytics.volume_by_card_type(spark, csv_dir).collect() == [
        ("Mastercard", 15, 3853),
        ("Visa", 15, 3549),
    ]
    assert analytics.above_percentile(spark, csv_dir).collect() == [
        (5028, 499),
        (5030, 490),
        (5021, 471),
    ]


def test_unordered_reports(spark, csv_dir):
    assert_rows_equal(analytics.amount_percentile(spark, csv_dir), [(462.0,)])
    assert_rows_equal(analytics.orphan_transactions(spark, csv_dir), [])
    assert_rows_equal(
        analytics.avg_amount_by_customer(spark, csv_dir),
        [("Cliente 1", 284.5), ("Cliente 5", 281.0), ("Cliente 8", 219.6)],
    )
    assert_rows_equal(
        analytics.blocked_card_holders(spark, csv_dir),
        [
            ("Cliente 4", "Bronze", "Mastercard", "Blocked"),
            ("Cliente 6", "Silver", "Mastercard", "Blocked"),
            ("Cliente 9", "Bronze", "Visa", "Blocked"),
        ],
    )


def test_cards_financial_master(spark, csv_dir):
    assert_rows_equal(
        integration.cards_financial_master(spark, csv_dir).drop(
            "load_date", "load_timestamp"
        ),
        [
            ("A1001", 1, "GOLD", "ACTIVE", "A", 0.029, 12.5, 5.0, 46.5),
            ("A1002", 2, "SILVER", "BLOCKED", "A", 0.035, 10.0, 4.0, 49.0),
            ("A1003", 3, "BRONZE", "ACTIVE", "A", 0.042, 8.5, 3.5, 54.0),
            ("A1004", 4, "GOLD", "ACTIVE", "A", 0.029, 12.5, 5.0, 46.5),
            ("A1005", 5, "SILVER", "BLOCKED", "A", 0.035, 10.0, 4.0, 49.0),
            ("B2001", 1, "GOLD", "ACTIVE", "B", 0.028, 11.5, 4.5, 44.0),
            ("B2002", 2, "SILVER", "BLOCKED", "B", 0.034, 9.25, 3.75, 47.0),
            ("B2003", 3, "GOLD", "ACTIVE", "B", 0.028, 11.5, 4.5, 44.0),
            ("B2004", 6, "BRONZE", "ACTIVE", "B", 0.04, 8.0, 3.25, 51.25),
            ("B2005", 7, "SILVER", "BLOCKED", "B", 0.034, 9.25, 3.75, 47.0),
        ],
    )


def test_business_rules(spark, csv_dir):
    migrated_df = rules.migrate_gold(spark, csv_dir, target="NEW").filter(
        "card_type = 'NEW'"
    )
    assert_rows_equal(migrated_df.select("card_id"), [("A1001",), ("A1004",)])
    assert_rows_equal(rules.high_usage_bronze(spark, csv_dir), [])
    assert_rows_equal(rules.premium_customers(spark, csv_dir), [])
    with pytest.raises(ValueError, match="issue_date"):
        rules.legacy_silver(spark, csv_dir)


def test_data_quality_run_writes_single_json_report_and_clean_row(
    spark, csv_dir, tmp_path
):
    assert plans.data_quality_run(spark, csv_dir, str(tmp_path)).collect() == [(20, 1)]

    (report,) = map(
        json.loads,
        read_published_lines(spark, tmp_path / "quality_report" / "document"),
    )
    assert (report.pop("page"), report.pop("pages")) == (1, 1)
    assert report == {
        "nulls": {"card_id": 4, "amount": 5, "tx_date": 9, "extra_column": 9},
        "duplicados": 0,
        "duplicados_tx_id": 0,
        "fechas_futuras": 5,
        "tx_ids_fecha_futura": [9001, 9007, 9013, 9015, 9016],
        "card_ids_invalidos": 7,
        "card_ids_invalidos_valores": ["X9999"],
        "campos_no_documentados": ["extra_column"],
        "montos_negativos": 9,
        "tx_ids_monto_negativo": [9003, 9004, 9005, 9007, 9009, 9011, 9012, 9013, 9017],
    }
    clean_lines = read_published_lines(spark, tmp_path / "clean_transactions")
    assert clean_lines == ["tx_id,card_id,amount,tx_date", "9019,B2003,50.0,2023-01-10"]


def test_full_batch_run_loads_clean_row(spark, csv_dir, tmp_path):
    counts = dict(
        plans.full_batch_run(spark, csv_dir, str(tmp_path)).drop("stage").collect()
    )
    assert (counts["orphan_transactions"], counts["cards_financial_master"]) == (0, 10)
    assert_rows_equal(
        read_table(spark, f"{tmp_path}/loaded_transactions"),
        [(9019, "B2003", 50.0, date(2023, 1, 10))],
    )
