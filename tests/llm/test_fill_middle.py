"""Fill-in-the-middle texts against a version by string slices, and back, on texts made up for the test."""

import random
import re
from hashlib import sha256

import pytest

from ledgerloom.llm.fill_middle import fill_in_middle, restore_text

SCHEMA = "doc_id long, text string, form int"


def plain(key, text, seed, percent, spm_percent, markers):
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digits = sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()
    first, second, change, order = (int(digits[i : i + 8], 16) for i in (0, 8, 16, 24))
    a, b = sorted((first % (len(units) + 1), second % (len(units) + 1)))
    if not text or any(m in text for m in markers) or change % 100 >= percent:
        return len(units), "plain", None, None, text
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    p, s, m = markers
    spm = order % 100 < spm_percent
    output = s + suffix + p + prefix + m + middle if spm else p + prefix + s + suffix + m + middle
    return len(units), "spm" if spm else "psm", len(prefix), len(middle), output


def made_up():
    rng = random.Random(5)
    texts = [None, "", "\n", "\n\n\n", "a", "a\n", "has <S> in it\n", "<", "<S\n>\n", "a\r\nb\x0bc d", "é😀\n" * 50]
    texts += ["".join(rng.choice("ab é😀<SPM>\n\n") for _ in range(rng.randint(0, 60))) for _ in range(300)]
    return [(rng.choice([None, *range(99)]) if i % 7 == 0 else i, t, 0) for i, t in enumerate(texts)]


@pytest.mark.parametrize(("percent", "spm_percent", "markers"), [(100, 50, ("<P>", "<S>", "<M>")), (40, 90, ("<pre>", "[s]", "é|"))])
def test_equals_slices_and_comes_back(spark, percent, spm_percent, markers):
    rows = made_up()
    cut = fill_in_middle(spark.createDataFrame(rows, SCHEMA).repartition(3), 7, percent, spm_percent, markers)
    got = restore_text(cut, markers).collect()
    found = [(r.doc_id, r.text, r.n_lines, r.form, r.prefix_chars, r.middle_chars, r.output) for r in got]
    assert sorted(found, key=str) == sorted(((k, t, *plain(k, t, 7, percent, spm_percent, markers)) for k, t, _ in rows), key=str)
    assert all(r.restored == (r.text or "") for r in got)
    assert {r.form for r in got} == {"plain", "psm", "spm"}


def test_empty_table_and_unusable_markers(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert restore_text(fill_in_middle(none)).count() == 0
    with pytest.raises(ValueError, match="markers"):
        fill_in_middle(none, markers=("<a", "a<", "<M>"))
