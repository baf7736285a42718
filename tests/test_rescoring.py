"""Tests for the state that the rescoring stream retains from each micro-batch."""

from glomera.operators.body import extract_body_readings
from glomera.sources.workspace import materialize
from glomera.streaming.rescoring import _split_by_kind, _select_scoring_inputs
from glomera.study import Study
from tests.support import assert_same_rows, get_executed_plan, lab_row, write_source


def test_scoring_input_selection_avoids_explode_and_is_idempotent(spark, tmp_path):
    rows = [
        lab_row(1, f"2020-01-0{day}", code, str(day))
        for day in (1, 2, 3)
        for code in (7, 8)
    ]
    study = Study(spark, write_source(tmp_path / "in", labs_all=rows))
    state_df = _select_scoring_inputs(
        materialize(study.results), materialize(extract_body_readings(study.labs))
    )
    assert "Generate" not in get_executed_plan(state_df)
    assert sorted(row.entry.day for row in state_df.collect()) == [1, 2, 3, 3, 3]
    assert_same_rows(
        _select_scoring_inputs(*_split_by_kind(state_df.union(state_df))), state_df
    )
