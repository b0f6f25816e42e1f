"""Licence scan against a word-by-word search."""

import random
import re

from motorlake.llm.license_scan import NAMES, Phrase, scan_licenses


def brute(text):
    lower = (text or "").translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower)
    places = [(i, p.label) for p in NAMES for i in range(len(words)) if words[i:i + len(p.words.split())] == p.words.split()]
    return len(words), sorted(i for i, _ in places), sorted({k for _, k in places})


def test_every_place_of_every_name(spark):
    r = random.Random(8)
    bits = ["GNU", "general", "public", "license", "License,", "apache", "Apache-license", "cc", "CC BY", "by", "mit",
            "MIT\n", "é", "x", "the", "?", "3", "gnu general public license"]
    texts = [" ".join(r.choice(bits) for _ in range(r.randint(0, 40))) for _ in range(400)] + [None, "", "cc by" * 3, "cc by " * 100_000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, score string")
    got = {r.doc_id: r for r in scan_licenses(docs).collect()}
    for i, t in enumerate(texts):
        assert (got[i].n_words, got[i].name_starts, got[i].name_labels) == brute(t), repr(t)
        assert set(got[i].name_labels) <= set(got[i].labels)
        assert got[i].score == 1.0 or not got[i].name_labels


def test_notices_allow_small_changes_but_not_in_mandatory_words(spark):
    long = [Phrase("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
                   ("source and binary forms",))]
    texts = ["Redistribution and use in source and binary forms, with or without CHANGES, are permitted",
             "Redistribution and use in source or binary forms, with or without modification, are permitted",
             "use in source and binary forms"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.labels, round(r.score, 2)) for r in scan_licenses(docs, notices=long).collect()}
    assert got == {0: (["bsd"], 0.93), 1: ([], 0.0), 2: ([], 0.0)}
    assert scan_licenses(docs.limit(0)).count() == 0


def test_terms_of_licences_that_are_not_named(spark):
    texts = {
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,\n"
        "provided that the above copyright notice and this permission notice appear in all copies.": "isc",
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it\n"
        " * and redistribute it freely, subject to the following restrictions:": "zlib",
        "This is free and unencumbered software released into the public domain.": "unlicense",
        "CC0 1.0 Universal": "cc0-1.0",
        "Eclipse Public License - v 2.0": "epl",
        "Boost Software License - Version 1.0 - August 17th, 2003": "bsl-1.0",
        "Neither the name of ACME nor the names of its contributors may be used to endorse or promote products derived from\n"
        "this software without specific prior written permission.": "bsd-3-clause",
        "Permission to use this software was granted to anyone who asked, with or without a fee.": "",
        "The names of its contributors appear in all copies of the book, now in the public domain.": "",
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: ",".join(r.labels) for r in scan_licenses(docs).collect()}
    assert got == dict(enumerate(texts.values()))
