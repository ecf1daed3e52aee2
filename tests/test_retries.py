"""Test that file-writing tasks can be retried without duplicating or losing data."""

from zipfile import ZipFile

from mirrorhouse.plans.mirror.refresh import refresh_from_folder
from mirrorhouse.plans.mirror.store import Mirror
from tests.support.compare import assert_rows_equal
from tests.support.faults import first_attempts_lost


def test_load_is_idempotent_under_task_retries(spark, tmp_path):
    exports_dir = tmp_path / "exports"
    mirror_root = str(tmp_path / "mirror")
    exports_dir.mkdir()
    with ZipFile(exports_dir / "Units.zip", "w") as archive:
        archive.writestr("Units.csv", "id,name\n1,Art\n2,Dance\n")

    with first_attempts_lost(spark):
        result_df = refresh_from_folder(spark, str(exports_dir), mirror_root)
    assert_rows_equal(result_df.select("action", "new_rows"), [("new", 2)])
    assert_rows_equal(
        Mirror(spark, mirror_root).table("units"), [(1, "Art"), (2, "Dance")]
    )
    assert_rows_equal(
        refresh_from_folder(spark, str(exports_dir), mirror_root).select("action"),
        [("skipped",)],
    )
