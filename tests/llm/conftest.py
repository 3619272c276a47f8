import pytest

from onwing.llm.workspace import MaterialisedTable
from tests.support import get_physical_plan


@pytest.fixture
def stored_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every intermediate table materialised during a test."""
    plans = []
    original_init = MaterialisedTable.__init__

    def init_and_record_plan(self, df, path):
        plans.append(get_physical_plan(df))
        original_init(self, df, path)

    monkeypatch.setattr(MaterialisedTable, "__init__", init_and_record_plan)
    return plans
