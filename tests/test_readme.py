import re
from pathlib import Path

README = Path(__file__).resolve().parents[1] / "README.md"
EXAMPLES = re.findall(
    r"```python\n(.*?)```", README.read_text(encoding="utf-8"), re.DOTALL
)


def test_example_imports_resolve():
    for statement in re.findall(r"^from .*", "".join(EXAMPLES), re.MULTILINE):
        exec(statement, {})


def test_custom_feature_group_example_runs(spark, tiny_dir, tmp_path, capsys):
    (example,) = (snippet for snippet in EXAMPLES if "FeatureGroup(" in snippet)
    patched_example = example.replace('"tables/', f'"{tiny_dir}/').replace(
        '"work/', f'"{tmp_path}/'
    )
    exec(patched_example, {"spark": spark})
    assert "open_o_totalprice_median_v1" in capsys.readouterr().out
