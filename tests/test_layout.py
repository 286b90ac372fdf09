"""Folders of the lake follow from what each layer is replaced or read by."""

from datetime import datetime, timedelta, timezone
from pathlib import PurePosixPath

import pytest

from larder.functions.layout import LAYERS, object_root, partition_path, tenant_root

# Late on the last of February in New York: already March in UTC.
RUN = datetime(2028, 2, 29, 21, 30, tzinfo=timezone(timedelta(hours=-5)))
PLACE = ["region=north", "country=norway"]
DATE = ["year=2028", "month=03", "day=01"]


@pytest.mark.parametrize("layer,source,folders", [
    ("bronze", "Scales", [*PLACE, *DATE]),      # runs are appended within a place
    ("silver", None, [*DATE, *PLACE]),          # a date is replaced whole, with all its places
])
def test_partition_folders_by_layer(layer, source, folders):
    path = partition_path("/data/", layer, "Fjord", "Stock", source=source, region="North", country="NORWAY", run_date=RUN)
    root = object_root("/data", layer, "Fjord", "Stock", source)
    assert path == root + "/".join(folders) + "/"
    below = PurePosixPath(root).relative_to(tenant_root("/data", layer, "Fjord"))
    assert below.parts == ((source, "stock") if source else ("stock",))


@pytest.mark.parametrize("layer", LAYERS)
def test_a_tenants_root_holds_no_other_tenant(layer):
    roots = [tenant_root("/data", layer, t) for t in ("fjord", "fjord2", "Fjord", "f")]
    assert not any(a != b and a.startswith(b) for a in roots for b in roots)


@pytest.mark.parametrize("name", ["", " x", "a/b", "..", ".hidden", "a*", "x?", "[a]", "{a}", "a\\b"])
def test_names_that_could_leave_their_folder_are_refused(name):
    for make in (lambda: object_root("/data", "silver", name, "stock"), lambda: object_root("/data", "gold", "fjord", name),
                 lambda: object_root("/data", "bronze", "fjord", "stock", name)):
        with pytest.raises(ValueError):
            make()


def test_layers_and_sources_that_do_not_fit():
    with pytest.raises(ValueError):
        object_root("/data", "copper", "fjord", "stock")
    with pytest.raises(ValueError):
        object_root("/data", "bronze", "fjord", "stock")
