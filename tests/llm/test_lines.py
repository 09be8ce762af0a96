import random

from tallyfold.llm.lines import remove_repeated_runs


def _expected(rows, run):
    """The same by comparing every window of lines with all windows before it."""
    seen, result = {}, []
    for id, text in sorted(set(rows), key=lambda r: (r[0] is not None, r[0] or 0)):
        if text is None:
            result.append((id, None, 0))
            continue
        lines = text.split("\n")
        held = [i for i, line in enumerate(lines) if line.strip(" \t\n\x0b\x0c\r")]
        gone = set()
        for size in range(1, run + 1):
            for k in range(len(held) - size + 1):
                window = tuple(lines[i] for i in held[k : k + size])
                if size < run and len(" ".join(window).split()) < 50:
                    continue
                if seen.setdefault(window, (id, k)) != (id, k):
                    gone.update(held[k : k + size])
        if 0 < len(held) < run and seen.setdefault(("whole", *(lines[i] for i in held)), id) != id:
            gone.update(held)
        left = "\n".join(line for i, line in enumerate(lines) if i not in gone)
        result.append((id, left if not gone or left.strip(" \t\n\x0b\x0c\r") else "", len(gone)))
    return result


def test_equals_comparing_all_windows(spark):
    rng = random.Random(3)
    rows = [(i, "\n".join(rng.choices(["a", "b", "", " ", "c c"], k=rng.randint(0, 12)))) for i in range(60)]
    rows += [(60, None), (61, ""), (62, "\n"), (None, "a\nb\nc c\na"), (63, "x\n" * 4000), (64, "y\nz\nw\n\n")] + [(65, "y\nz\nw")] * 3
    table = spark.createDataFrame([(*r, "kept", "old") for r in rows], "doc_id long, text string, id string, n_lines_removed string")
    got = remove_repeated_runs(table).collect()
    assert len(got) == len(rows) and all(r.id == "kept" for r in got)
    assert {(r.doc_id, r.text, r.n_lines_removed) for r in got} == set(_expected(rows, 3))


def test_long_passages_and_short_copies(spark):
    long, half = " ".join(map(str, range(50))), " ".join(map(str, range(25)))
    texts = [
        f"{long}\nfirst", f"second\n{long}", long, f"{half}\n{half} a\nthird", f"fourth\n{half}\n\n{half} a", f"fifth\n{half}",
        "a short text", "a short text", "a short text\nwith more", "with more",
    ]
    got = remove_repeated_runs(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [(r.text, r.n_lines_removed) for r in sorted(got)] == [
        (texts[0], 0), ("second", 1), ("", 1), (texts[3], 0), ("fourth\n", 2), (texts[5], 0),
        (texts[6], 0), ("", 1), (texts[8], 0), (texts[9], 0),
    ]


def test_equals_comparing_all_windows_of_long_lines(spark):
    rng = random.Random(5)
    lines = ["a " * n for n in (1, 20, 24, 25, 26, 30, 49, 50, 60)] + [""]
    rows = [(i, "\n".join(rng.choices(lines, k=rng.randint(0, 6)))) for i in range(80)]
    got = remove_repeated_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {tuple(r) for r in got} == set(_expected(rows, 3))


def test_empty_table(spark):
    assert remove_repeated_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
