from ledgerline.session import path_kind, run_folder, shared_folder


def test_path_kinds(spark, tmp_path):
    (tmp_path / "one").write_text("x")
    for prefix in ("", "file:", "file://"):
        kinds = [path_kind(spark, f"{prefix}{tmp_path}{name}") for name in ("", "/one", "/none")]
        assert kinds == ["folder", "file", None]


def test_runs_get_fresh_folders(spark, tmp_path):
    assert shared_folder(spark)
    first = run_folder(spark, "job", str(tmp_path))
    second = run_folder(spark, "job", str(tmp_path))
    assert first != second
    assert first.startswith(f"{tmp_path}/job/")
