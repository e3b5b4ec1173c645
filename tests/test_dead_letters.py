"""Dead letters read again, against a plain reader of JSON texts that may end anywhere."""

from __future__ import annotations

import json
import re

import pytest

from routewise.operators.dead_letters import with_entries
from tests.brute import  _field, _loads, decode

WORD = re.compile(r"""[^ \t\r\n"'{}\[\]:,]+""")
NUMBER = re.compile(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?")


class Cut(Exception):
    """The text ends here."""


def skip(text, i):
    while i < len(text) and text[i] in " \t\r\n":
        i += 1
    if i == len(text):
        raise Cut
    return i


def string_end(text, i):
    quote, i = text[i], i + 1
    while i < len(text):
        if text[i] == quote:
            return i + 1
        if text[i] < " ":
            raise ValueError
        if text[i] == "\\":
            escape = text[i + 1 : i + 6]
            if escape[:1] == "u":
                if not re.fullmatch("u[0-9a-fA-F]*", escape):
                    raise ValueError
                i += 4
            elif escape and escape[0] not in "\"\\/bfnrt'":
                raise ValueError
            i += 1
        i += 1
    raise Cut


def value_end(text, i):
    if text[i] in "\"'":
        return string_end(text, i)
    if text[i] == "{":
        return object_end(text, i, [])
    if text[i] == "[":
        i = skip(text, i + 1)
        while text[i] != "]":
            i = skip(text, value_end(text, i))
            if text[i] == ",":
                i = skip(text, i + 1)
                if text[i] == "]":
                    raise ValueError
            elif text[i] != "]":
                raise ValueError
        return i + 1
    word = WORD.match(text, i)
    if not word:
        raise ValueError
    whole = word[0] in ("true", "false", "null") or NUMBER.fullmatch(word[0])
    if word.end() == len(text):
        if whole or NUMBER.fullmatch(word[0] + "0") or any(w.startswith(word[0]) for w in ("true", "false", "null")):
            raise Cut
    if not whole:
        raise ValueError
    return word.end()


def object_end(text, i, entries):
    i = skip(text, i + 1)
    while text[i] != "}":
        if text[i] not in "\"'":
            raise ValueError
        key = i, (i := string_end(text, i))
        i = skip(text, i)
        if text[i] != ":":
            raise ValueError
        value = (i := skip(text, i + 1)), (i := value_end(text, i))
        entries.append((_loads(text[slice(*key)])[0], _field(_loads(text[slice(*value)])[0])))
        i = skip(text, i)
        if text[i] == ",":
            i = skip(text, i + 1)
            if text[i] == "}":
                raise ValueError
        elif text[i] != "}":
            raise ValueError
    return i + 1


def read(text):
    """``(cut_off, entries)`` of an object, None for other texts."""
    entries = []
    try:
        start = skip(text, 0)
        if text[start] != "{":
            return None
    except Cut:
        return None
    try:
        end = object_end(text, start, entries)
    except Cut:
        return True, entries
    except ValueError:
        return None
    return None if text[end:].strip() else (False, entries)


@pytest.mark.parametrize(
    "whole",
    [
        # made-up payloads with nested values, escapes, repeated keys and each kind of number
        r'{"id": "7", "a":[false,{"b":"x,}]"},[]], "ID" : -12.50e+3 , "email":"q\"\\é\n", "t":true,"n":null}  ',
        r"""{'id':'it\'s "7"', "x":{}, "x":{"y":[null,false]}, " Location ":"Ünter, 😀", "z":0.10}""",
        r'{"a":1,"b" "c"}',
        r'{"a":[1,2}',
        r'{"a":01,"b":2}',
        r'{"a":1,,"b":2}',
        r'{"a":1} {"b":2}',
        r'{"a":"\x","b":nul}',
    ],
)
def test_objects_cut_off_at_every_character(spark, whole):
    texts = sorted({whole[:i] for i in range(len(whole) + 1)})
    rows = with_entries(spark.createDataFrame([(t,) for t in texts], "_text string")).collect()
    got = {r._text: (r.cut_off, [tuple(e) for e in r.entries]) for r in rows}
    assert got == {t: read(t) for t in texts if read(t)}


def test_long_and_deep_payloads(spark):
    name = "x\\n" * 200_000
    texts = [f'{{"id":"1","first_name":"{name}', f'{{"id":"1","a":{"[" * 500}', f'{{"id":"1","a":"{name}"', None, ""]
    rows = with_entries(spark.createDataFrame([(t,) for t in texts], "_text string")).collect()
    assert sorted(len(r.entries) for r in rows) == [1, 1, 2]
