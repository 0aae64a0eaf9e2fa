import re

from latewing.plans import reports
GOOD = "5,4,Q1,20001,Q1,N123AB,0042,10001,1000101,AAA,10002,1000201,BBB,0605,0,0600-0659,0812,1,0,0,812,"


def frame(spark, lines, file_name="f1.csv"):
    return spark.createDataFrame(
        [(file_name, i, l) for i, l in enumerate(lines)], "file_name string, line_no bigint, line string"
    )


def test_rejected_lines_are_found_without_parsing_again(spark, data_root):
    rejected = reports.ontime_csv_quarantine(spark, f"{data_root}/sf0.001")
    plan = rejected._jdf.queryExecution().optimizedPlan().toString()
    assert "regexp_extract_all" not in plan
    assert rejected.where("reason IS NULL").count() == 0
