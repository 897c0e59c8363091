"""Operators that look at each text by itself, against libraries and plain code."""

import os
import random
import time

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from tokenferry.llm import digests, licenses, pieces, token_files

FOLDER = os.environ.get("TOKENIZER_DIR", "")
MODEL, WORDS = os.path.join(FOLDER, pieces.MODEL_FILE), os.path.join(FOLDER, token_files.TOKENIZER_FILE)
PARTS = ["the", "tion", "return", "  ", " ", "\n", "====", "</s>", "<0x0A>", "é", "漢", "🙂", "́", "İ", ".", ",", "'s", "<|endoftext|>", "x86", "\xa0", "▁", "\x00"]


def made_texts(n):
    chance = random.Random(3)
    return ["".join(chance.choice(PARTS) for _ in range(chance.randint(0, 14))) for _ in range(n)]


def test_pieces_equal_the_library():
    own, library = pieces.PieceCodec(MODEL), sentencepiece.SentencePieceProcessor(model_file=MODEL)
    for text in made_texts(5000):
        ids = library.encode(text)
        assert own.encode(text).tolist() == ids, text
        assert own.decode(np.array(ids, np.int32)) == library.decode(ids), text


def test_a_word_is_encoded_once_whatever_signs_follow():
    own, library = pieces.PieceCodec(MODEL), sentencepiece.SentencePieceProcessor(model_file=MODEL)
    text = " ".join(f"wrelthing{sign}" for sign in ("", ",", ".\n", "$$$", "...", ")"))
    assert own.encode(text).tolist() == library.encode(text)
    assert [w for w in own.words if "wrelthing" in w] == ["▁wrelthing"]


def test_lists_of_ids_are_decoded_each_by_itself():
    own, texts = pieces.PieceCodec(MODEL), ["", " a", "é🙂", "", "漢 \x00", "the end"]
    ids = [own.encode(t) for t in texts]
    ids[1:1] = [np.array([own.byte_ids[0xF0], own.byte_ids[0x41]], np.int32)]  # begins a character and breaks off
    ends = np.cumsum([0, *map(len, ids)])
    assert own.decode_lists(np.concatenate(ids), ends).to_pylist() == ["", "\ufffdA", *texts[1:]]
    assert own.decode_lists(np.concatenate(ids), ends[4:]).to_pylist() == texts[3:]


def test_piece_round_trip_of_odd_rows(odd_texts, no_texts):
    back = pieces.decode_documents(pieces.encode_documents(odd_texts, MODEL), MODEL).collect()
    assert sorted(r.text for r in back) == sorted(r.text or "" for r in odd_texts.collect())
    assert pieces.round_trip_digests(no_texts, MODEL).count() == 0


def test_packed_ids_come_back():
    chance = np.random.default_rng(0)
    for n in (0, 1, 60, 61, token_files.BLOCK, token_files.BLOCK + 1, 9000):
        for high in (1, 2, 300, 1 << 40, 1 << 63):
            ids = chance.integers(0, high, n, dtype=np.uint64)
            ids[:1] = 2**64 - 1
            words, blocks, escapes = token_files.pack(ids)
            assert (token_files.unpack(words, escapes) == ids).all()
            assert all((token_files.unpack(words[b:], escapes) == ids[i * token_files.BLOCK :]).all() for i, b in enumerate(blocks))


def test_token_files_equal_the_library(spark, frame, odd_texts, no_texts, tmp_path):
    texts = made_texts(300)
    library = Tokenizer.from_file(WORDS)
    token_files.write_token_files(frame(texts), str(tmp_path / "a"), WORDS)
    start = 0
    for r, text in zip(token_files.read_token_files(spark, str(tmp_path / "a")).orderBy("doc_id").collect(), texts, strict=True):
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert ids == [*library.encode(text, add_special_tokens=False).ids, token_files.END_ID]
        assert r.start == start
        start += len(ids)
    token_files.write_token_files(odd_texts, str(tmp_path / "b"), WORDS)
    assert token_files.read_token_files(spark, str(tmp_path / "b")).count() == odd_texts.count()
    token_files.write_token_files(no_texts, str(tmp_path / "c"), WORDS)
    assert token_files.read_token_files(spark, str(tmp_path / "c")).count() == 0


def test_license_rules():
    assert len(licenses.RULES) > 200
    scan = licenses.scan
    assert scan(b"") == (0, 0, None, None, "", "", 0.0)
    assert scan("Été. Released under the MIT License!".encode()) == (6, 1, 2, 2, "mit", "mit", 1.0)
    assert scan(b"Apache License, Version 2.0. apache license version 2")[1:4] == (2, 0, 5)
    # The wider GNU names hold the narrower one, whose detection is dropped.
    assert scan(b"licensed under the GNU Lesser General Public License v3")[5] == "lgpl-3"
    assert scan(b"licensed under the permit licenser")[5] == ""


def test_license_texts_and_expressions():
    gnu = "redistribute it and/or modify it under the terms of the GNU %s as published by the Free Software Foundation, either version %s of the License, or (at your option) any later version"
    expected = {
        gnu % ("General Public License", "3"): "gpl-3",
        gnu % ("Lesser General Public License", "2.1"): "lgpl-2.1",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the": "mit",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:": "bsd",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software": "bsd-3-clause",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice": "isc",
        "licensed under MIT or Apache-2.0": "apache-2,mit",
        "SPDX-License-Identifier: MIT OR Apache-2.0 OR CC-BY-SA-4.0": "apache-2,cc-by-sa,mit",
        "licensed under the BSD license": "bsd",
        "licensed under the MIT license and written by hand": "mit",
        "endorse this, with permission to use the software and redistribution": "",
    }
    assert {text: licenses.scan(text.encode())[5] for text in expected} == expected


def test_very_many_license_mentions():
    # Twice the mentions may take about twice the time, not four times.
    def seconds(n):
        text = b"licensed under the MIT license, " * n
        start = time.process_time()
        assert licenses.scan(text)[1] == n
        return time.process_time() - start

    seconds(1000)
    assert seconds(80_000) < 3 * seconds(40_000)


def test_every_name_of_a_license_is_known():
    # Made-up notices, by label: SPDX identifiers, then other names.
    identifiers = {
        "0bsd": "0BSD", "afl-3": "AFL-3.0", "agpl-3": "AGPL-3.0-or-later", "apache-1.1": "Apache-1.1", "apache-2": "Apache-2.0", "artistic-2": "Artistic-2.0",
        "blueoak-1": "BlueOak-1.0.0", "bsd-2-clause": "BSD-2-Clause", "bsd-3-clause": "BSD-3-Clause", "bsd-4-clause": "BSD-4-Clause", "bsl-1": "BSL-1.0",
        "busl-1.1": "BUSL-1.1", "cc-by": "CC-BY-4.0", "cc-by-nc-nd": "CC-BY-NC-ND-4.0", "cc-by-nc-sa": "CC-BY-NC-SA-2.5", "cc-by-nc": "CC-BY-NC-4.0",
        "cc-by-nd": "CC-BY-ND-3.0", "cc-by-sa": "CC-BY-SA-4.0", "cc0-1": "CC0-1.0", "cddl-1": "CDDL-1.1", "cecill-2": "CECILL-2.1", "ecl-2": "ECL-2.0",
        "epl-1": "EPL-1.0", "epl-2": "EPL-2.0", "eupl-1.2": "EUPL-1.2", "gfdl-1.3": "GFDL-1.3-only", "gpl-2": "GPL-2.0+", "gpl-3": "GPL-3.0-only", "isc": "ISC",
        "lgpl-2.1": "LGPL-2.1", "lgpl-3": "LGPL-3.0-only", "mit": "MIT", "mpl-1.1": "MPL-1.1", "mpl-2": "MPL-2.0", "ms-pl": "MS-PL", "odbl-1": "ODbL-1.0",
        "ofl-1.1": "OFL-1.1", "osl-3": "OSL-3.0", "postgresql": "PostgreSQL", "python-2": "Python-2.0", "unlicense": "Unlicense", "upl-1": "UPL-1.0",
        "wtfpl": "WTFPL", "zlib": "Zlib", "zpl-2.1": "ZPL-2.1",
    }
    assert set(identifiers) == {label for label, _, _ in licenses.LICENSES}
    names = [
        ("0bsd", "BSD Zero Clause"), ("0bsd", "Zero-Clause BSD"), ("afl-3", "Academic Free License v3.0"), ("agpl-3", "GNU Affero General Public License v3"),
        ("agpl-3", "GNU AGPLv3"), ("apache-1.1", "Apache Software License 1.1"), ("apache-1.1", "ASL 1.1"), ("apache-2", "ASL 2.0"), ("apache-2", "Apache License, Version 2.0"),
        ("artistic-2", "Artistic License 2.0"), ("blueoak-1", "Blue Oak Model License 1.0.0"), ("cc-by", "Creative Commons BY 4.0"),
        *(("bsd-2-clause", name) for name in ("simplified BSD", "2-clause BSD", "two-clause BSD", "BSD two-clause")),
        *(("bsd-3-clause", name) for name in ("new BSD", "revised BSD", "modified BSD", "3-clause BSD", "three-clause BSD", "BSD three-clause")),
        *(("bsd-4-clause", name) for name in ("original BSD", "4-clause BSD", "four-clause BSD", "BSD four-clause")),
        ("bsl-1", "Boost Software License, Version 1.0"), ("busl-1.1", "Business Source License 1.1"), ("busl-1.1", "BSL 1.1"),
        ("cc-by", "Creative Commons Attribution 4.0 International"), ("cc-by-nc", "Creative Commons Attribution-NonCommercial 4.0"),
        ("cc-by-nc", "Creative Commons Attribution-Non-Commercial 3.0"), ("cc-by-nc-nd", "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0"),
        ("cc-by-nc-sa", "Creative Commons Attribution-NonCommercial-ShareAlike 4.0"), ("cc-by-nd", "Creative Commons Attribution-NoDerivs 3.0"),
        ("cc-by-sa", "Creative Commons Attribution-ShareAlike 3.0 Unported"), ("cc-by-sa", "Creative Commons BY-SA 4.0"), ("cc0-1", "Creative Commons Zero v1.0 Universal"),
        ("cddl-1", "Common Development and Distribution License (CDDL) v1.0"), ("cecill-2", "CeCILL Free Software License 2.1"), ("ecl-2", "Educational Community License 2.0"),
        ("epl-1", "Eclipse Public License 1.0"), ("epl-2", "Eclipse Public License v. 2.0"), ("eupl-1.2", "European Union Public Licence 1.2"),
        ("gfdl-1.3", "GNU Free Documentation License, Version 1.3"), ("gfdl-1.3", "GNU FDL 1.2"), ("gpl-2", "GPLv2"), ("gpl-3", "GPL v3"), ("gpl-3", "GNU GPL, version 3"),
        ("gpl-2", "GNU General Public License as published by the Free Software Foundation; either version 2 of the License"), ("lgpl-2.1", "GNU LGPL v2.1"),
        ("lgpl-3", "GNU Lesser General Public License v3"), ("mit", "Expat"), ("mpl-1.1", "Mozilla Public License 1.1"), ("mpl-2", "Mozilla Public License, v. 2.0"),
        ("ms-pl", "Microsoft Public License"), ("odbl-1", "ODbL"), ("odbl-1", "Open Data Commons Open Database License v1.0"), ("ofl-1.1", "SIL Open Font License, Version 1.1"),
        ("ofl-1.1", "SIL OFL 1.1"), ("osl-3", "Open Software License 3.0"), ("python-2", "PSF License Version 2"), ("python-2", "Python Software Foundation License 2"),
        ("upl-1", "Universal Permissive License v1.0"), ("wtfpl", "Do What The Fuck You Want To Public License"), ("zlib", "zlib/libpng"), ("zpl-2.1", "Zope Public License 2.1"),
    ]
    notices = [(label, f"SPDX-License-Identifier: {name}") for label, name in identifiers.items()]
    notices += [(label, f"It is licensed under the {name}.") for label, name in [*identifiers.items(), *names]]
    for label, notice in notices:
        _, _, _, _, base, labels, _ = licenses.scan(notice.encode())
        assert label in labels.split(",") and set(labels.split(",")) <= {label, *base.split(",")}, (notice, labels)


def test_license_scan_of_odd_rows(odd_texts, no_texts):
    assert {r.labels for r in licenses.scan_documents(odd_texts).collect()} == {""}
    assert licenses.scan_documents(no_texts).count() == 0


def test_digests_follow_the_order_of_ids(frame, odd_texts, no_texts):
    texts = ["abc def ghi " * 30, "", "xyz", "other words " * 40, "abc def ghi " * 30]
    found = digests.compare_with_next(frame(texts)).orderBy("doc_id").collect()
    for i, r in enumerate(found):
        text, after = texts[i], texts[(i + 1) % len(texts)]
        half = len(text) // 2
        edited = (text[: len(text) - half] + after[:half]).encode()
        assert (r.fingerprint, r.edited_fingerprint) == (digests.digest(text.encode()).hex(), digests.digest(edited).hex())
        assert 0 <= r.near_next <= 1
    assert found[4].near_next == 1.0
    assert found[0].near_edited > found[0].near_next
    assert digests.compare_with_next(odd_texts).count() == odd_texts.count()
    assert digests.compare_with_next(no_texts).count() == 0
