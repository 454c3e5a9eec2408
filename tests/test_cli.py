import os

import pytest
from orderlake.__main__ import main


def test_bad_day_exits_before_any_write(spark, data_root, tmp_dir):
    with pytest.raises(SystemExit) as exc:
        main(["run-day", "--source", f"{data_root}/sf0.001", "--lake", f"{tmp_dir}/lake", "--day", "2017-02-30"])
    assert exc.value.code == 2
    assert not os.path.exists(f"{tmp_dir}/lake")


def test_run_day_builds_the_three_layers(spark, data_root, tmp_dir):
    assert main(["run-day", "--source", f"{data_root}/sf0.001", "--lake", f"{tmp_dir}/lake", "--day", "2017-11-24"]) == 0
    assert sorted(os.listdir(f"{tmp_dir}/lake")) == ["bronze", "gold", "silver"]
