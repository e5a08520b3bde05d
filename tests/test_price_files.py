import csv
import io
from datetime import date
from pathlib import Path

from hypothesis import given
from hypothesis import strategies as st
from barlab.operators import bars
from barlab.operators.bars import DAY
from barlab.sources.csv_files import read_price_folder
from tests.awkward_data import make_csv_text
from tests.compare import collect_sorted_tuples
from tests.test_scale import get_executed_plan

PRICES = st.floats(min_value=1e-9, max_value=1e12)
NOTES = st.text('ab ,"\\é', max_size=6)
ROW_VALUES = st.tuples(PRICES, PRICES, PRICES, PRICES, st.integers(0, 2**63 - 1), NOTES)
CSV_LAYOUTS = st.tuples(
    st.permutations(range(7)),
    st.sampled_from([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
    st.sampled_from(["\n", "\r\n"]),
)


def test_query_opens_only_required_files(spark, tmp_path):
    for symbol in "ABC":
        (tmp_path / f"{symbol}.csv").write_text(make_csv_text([3.0]))
    files_df = read_price_folder(spark, str(tmp_path))
    assert "ArrowEvalPython" not in get_executed_plan(
        files_df.select("symbol", "saved_at")
    )
    filtered_df = files_df.where("symbol = 'B'")
    assert (
        "Filter" not in get_executed_plan(filtered_df).partition("ArrowEvalPython")[0]
    )
    assert collect_sorted_tuples(filtered_df, "symbol", "content") == [
        ("B", make_csv_text([3.0]))
    ]
