"""Address rules and terms, and licence texts under changes of layout; all inputs are made up."""

from __future__ import annotations

from importlib.resources import files

from loomkit.llm.jobs import PAGE_RULES
from loomkit.llm.licence_texts import LICENCES
from loomkit.llm.licences import find_licences
from loomkit.llm.url_filter import judge_urls


def test_rules_and_terms(spark):
    cases = {
        "http://A.Example.COM/en/1?x": ("a.example.com", "/en/1", "example.com/en/", "block"),
        "https://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "https://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "https://example.com": ("example.com", "", None, "allow"),
        "ftp://x.net/fr/a#b": ("x.net", "/fr/a", "net/fr/", "block"),
        "http://x.org/a://b.com/": ("x.org", "/a://b.com/", None, "allow"),
        "no scheme.com/": ("", "", None, "allow"),
        "http://x.org/casino": ("x.org", "/casino", None, "allow"),
        "http://x.org/casino?casino": ("x.org", "/casino", None, "allow"),
        "http://x.org/casino?poker=1": ("x.org", "/casino", None, "block"),
        "http://x.org/casinos-pokers": ("x.org", "/casinos-pokers", None, "allow"),
        "http://xxx.org/": ("xxx.org", "/", None, "block"),
        "http://sexxxy.org/\n": ("sexxxy.org", "/\n", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    df = spark.createDataFrame([(i, url, "clash") for i, url in enumerate(cases)], "page_id long, url string, host string")
    got = {x.page_id: (x.host, x.path, x.rule, x.verdict) for x in judge_urls(df, PAGE_RULES).collect()}
    assert got == dict(enumerate(cases.values()))
    assert judge_urls(df.limit(0), PAGE_RULES).count() == 0


def test_licences_in_other_dress(spark):
    mit, bsd = LICENCES[0][1], next(x for name, x in LICENCES if name == "BSD-3-Clause")
    texts = [
        (mit, "MIT"), ("Copyright (c) 2020 A. Person\n\n" + mit.upper().replace(" ", "\n  "), "MIT"), (mit.replace("sublicense", "sub-licence"), "MIT"),
        (bsd.replace('"AS IS"', "``AS IS''").replace("1.", "(1)"), "BSD-3-Clause"), (mit + " And more.", None), (mit[: len(mit) // 2], None), ("", None), (None, None),
        ("LICENSED UNDER CC-BY-NC 4.0", "CC-BY-NC-4.0"),
    ]
    df = spark.createDataFrame([(i, text, "clash") for i, (text, _) in enumerate([*texts, texts[0]])], "doc_id long, text string, digest string")
    got = {x.doc_id: x.licence for x in find_licences(df).collect()}
    assert got == {i: licence for i, (_, licence) in enumerate([*texts, texts[0]])}
    assert find_licences(df.limit(0)).count() == 0


def test_licences_as_published(spark):
    whole = {x.name.removesuffix(".txt"): x.read_text(encoding="utf-8") for x in files("loomkit.llm").joinpath("licence_files").iterdir()}
    assert {"Apache-2.0", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "LGPL-3.0-only", "MPL-2.0", "CC0-1.0"} <= set(whole)
    first = lambda name: next(x for licence, x in LICENCES if licence == name)
    owner = "\n\nCopyright (c) 2020 A. Person\nAll rights reserved.\n\n"
    texts = [*whole.items(), ("Apache-2.0", whole["Apache-2.0"].replace("[yyyy] [name of copyright owner]", "2020 A. Person"))]
    texts += [("MIT", "The MIT License (MIT)" + owner + first("MIT")), ("ISC", "ISC License" + owner + first("ISC")), ("0BSD", "BSD Zero Clause License" + owner + first("0BSD"))]
    texts += [(name, title + owner + body) for name, title in (("BSD-2-Clause", "BSD 2-Clause License"), ("BSD-3-Clause", "BSD 3-Clause License")) for body in (first(name), first(name).replace("1.", "*").replace("2.", "*").replace("3.", "*"))]
    df = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(texts)], "doc_id long, text string")
    assert {x.doc_id: x.licence for x in find_licences(df).collect()} == {i: name for i, (name, _) in enumerate(texts)}
