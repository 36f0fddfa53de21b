"""Where jobs put their intermediate tables."""

import os
import subprocess
import sys
import textwrap

from cadenza.session import fresh_dir, shared_dir


def test_shared_dir_reads_the_session_setting(spark):
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    base = shared_dir(spark)
    if configured:
        assert base == configured.rstrip("/")
    a, b = fresh_dir(spark, "job"), fresh_dir(spark, "job")
    assert a != b and a.startswith(base + "/job-")


def test_unset_setting_gets_one_scratch_folder_in_local_mode(tmp_path):
    # A separate Python process, so that its session starts without the setting.
    script = textwrap.dedent("""
        import sys
        sys.path.insert(0, %r)
        from cadenza.session import build_session, shared_dir
        spark = build_session("local[1]")
        first, second = shared_dir(spark), shared_dir(spark)
        assert first == second, (first, second)
        spark.range(3).write.parquet(first + "/probe-" + spark.sparkContext.applicationId)
        assert spark.sparkContext.getConf().get("spark.checkpoint.dir", None) is None
        print("OK", first)
        spark.stop()
    """) % (str(__import__("pathlib").Path(__file__).resolve().parents[1]),)
    # An empty configuration folder, so that no default names a checkpoint folder.
    empty_conf = tmp_path / "conf"
    empty_conf.mkdir()
    env = dict(os.environ, SPARK_CONF_DIR=str(empty_conf))
    out = subprocess.run([sys.executable, "-c", script], capture_output=True, text=True,
                         timeout=300, env=env)
    assert "OK" in out.stdout, out.stderr[-2000:]
