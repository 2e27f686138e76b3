"""Cut lines are compared with a plain search: try every beginning and every way to close it."""

import json

from orderflow.functions.cut_json import with_cut_repaired


def is_object(text):
    def unique(pairs):
        if len(dict(pairs)) < len(pairs):
            raise ValueError
        return dict(pairs)
    try:
        return isinstance(json.loads(text, object_pairs_hook=unique), dict) and text[:1] == "{"
    except ValueError:
        return False


def open_brackets(text):
    closers, inside, escaped = [], False, False
    for c in text:
        if inside:
            inside, escaped = escaped or c != '"', not escaped and c == "\\"
        elif c == '"':
            inside = True
        elif c in "{[":
            closers.append("}" if c == "{" else "]")
        elif c in "}]" and closers:
            closers.pop()
    return "".join(reversed(closers))


def expected(text):
    """For beginnings of a valid object: the longest part that only lacks brackets, without a number at the end."""
    if is_object(text):
        return text
    end = len(text)
    while end and (text[end - 1].isdigit() or text[end - 1] in "+-.eE") and not text[:end].endswith(("true", "false")):
        end -= 1
    for size in range(end if end < len(text) and not inside_string(text) else len(text), 0, -1):
        if is_object(text[:size] + open_brackets(text[:size])):
            return text[:size] + open_brackets(text[:size])
    return text


def inside_string(text):
    inside = escaped = False
    for c in text:
        inside, escaped = (escaped or c != '"', not escaped and c == "\\") if inside else (c == '"', False)
    return inside


def test_every_cut_of_an_object_is_repaired(spark):
    # Made-up messages with nesting, escapes and odd spacing.
    whole = [r'{"messageId": "m-\"1\\", "n": -12.5e+3, "payload": {"a": [1, {"b": "é]"}, true], "c": null , "d": false}, "e": [], "f": {}, "é": [[0.5]]}',
             r'{"a":"{[\\\\","b":[12,34],"ab":7}', '{ }']
    lines = [text[:size].strip(" ") for text in whole for size in range(1, len(text) + 1)]
    found = with_cut_repaired(spark.createDataFrame([(line,) for line in lines], "line string"), "line", "repaired").collect()
    wrong = [(row["line"], row["repaired"], expected(row["line"])) for row in found if row["repaired"] != expected(row["line"])]
    assert not wrong, wrong[:5]


def test_other_lines_stay_as_they_are(spark):
    # Made-up lines that no further text would mend.
    lines = ["", "  ", "[1, 2", '{"a": 1} x', '{"a": 1}}', "{'a': 1", '{"a": 1, "a": 2', '{"a": 1, "a"', '{"a" 1', '{"a": tru e', '{"a": 1]', "12", '{"a": 01, "b', None, '{"a": "x\ty"}']
    found = with_cut_repaired(spark.createDataFrame([(line,) for line in lines], "line string"), "line", "repaired").collect()
    assert [row["repaired"] for row in found] == [line if line is None else line.strip() for line in lines]
    padded = with_cut_repaired(spark.createDataFrame([('\t {"a": "b" \n',)], "line string"), "line", "repaired").first()
    assert padded["repaired"] == '{"a": "b"}'
