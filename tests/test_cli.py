import os

from popstrat.__main__ import _value


def test_values_follow_the_declared_types():
    assert _value("6", "str | None") == "6"
    assert _value("none", "str | None") is None
    assert _value("6", "int") == 6
    assert _value("KEL,TAB", "Iterable[str]") == ["KEL", "TAB"]
    assert _value("2,3", "Iterable[int]") == [2, 3]
