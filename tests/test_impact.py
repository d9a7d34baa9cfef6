"""Trying changed mapping rules on the risk conversion."""

from __future__ import annotations

import pytest
from cutover.plans.impact import sheet_change_impact
from cutover.plans.sheet import Rule, SheetError


@pytest.mark.parametrize("rule", [
    Rule("risk_master", 0, "active", "gen_str_prefix", "active_ind"),  # no length
    Rule("risk_master", 0, "active", "gen_unheard_of", "active_ind"),
    Rule("risk_master", 0, "active", "gen_trim", "no_such_target"),
    Rule("risk_master", 0, "active", "gen_trim", "risk_dmn_cd"),  # splits rows
])
def test_invalid_changes_are_refused(spark, sf0001, rule):
    with pytest.raises(SheetError):
        sheet_change_impact(spark, sf0001, changes=[rule])
