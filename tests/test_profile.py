"""Profiles are read from JSON and checked for columns that they name but lack."""
import json
from datetime import date
from decimal import Decimal

import pytest

from dropwise.profile import DateRule, IntegerRule, ProfileError, load_profile

# a made-up profile
PARCELS = {"name": "parcels", "key": "parcel", "columns": [
    {"name": "parcel", "type": "string", "required": True, "case": "upper"},
    {"name": "weight", "type": "integer", "min": 1, "max": 30},
    {"name": "sent", "type": "date", "min": "2024-01-01"}]}


def _load(folder, **changes):
    path = f"{folder}/parcels.json"
    with open(path, "w") as out:
        json.dump(PARCELS | changes, out)
    load_profile.cache_clear()
    return load_profile(path)


def test_rules_take_their_options(scratch):
    profile = _load(scratch)
    assert profile.column_names == ["parcel", "weight", "sent"] and profile.required_columns == ["parcel"]
    assert profile.rules["weight"] == IntegerRule(name="weight", min=Decimal(1), max=Decimal(30))
    assert profile.rules["sent"] == DateRule(name="sent", min=date(2024, 1, 1))


@pytest.mark.parametrize("changes", [
    {"key": "box"}, {"roles": {"price": "cost"}}, {"columns": PARCELS["columns"] * 2},
    {"columns": [{"name": "parcel", "type": "colour"}]},
    {"columns": [{"name": "parcel", "type": "string", "expected_when": {"column": "status", "values": ["sent"]}}]}])
def test_inconsistent_profiles_are_refused(scratch, changes):
    with pytest.raises(ProfileError):
        _load(scratch, **changes)


def test_unknown_profile():
    with pytest.raises(ProfileError):
        load_profile("no_such_profile")
