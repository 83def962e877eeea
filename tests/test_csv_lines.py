"""Performance tests for CSV line parsing."""

import re

from millwright.sources.csv_lines import ParsedCsv, extract_lines_from_texts
from millwright.sources.literals import create_small_df
from millwright.sources.scratch import materialize
from tests.support import configured

# The JVM does not JIT-compile methods whose bytecode exceeds this size.
MAX_JIT_METHOD_BYTES = 8_000


def test_generated_parsing_code_stays_below_jit_limit(spark, capsys):
    texts_df = materialize(
        create_small_df(spark, [("a.csv", "")], "file_name string, content string")
    )
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        ParsedCsv.of_lines(extract_lines_from_texts(texts_df)).records.explain(
            "codegen"
        )
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < MAX_JIT_METHOD_BYTES
