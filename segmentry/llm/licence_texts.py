"""Training data for the licence scanner: public licence notices and rule-based augmentations."""

import random
import re
from collections.abc import Iterator, Mapping, Sequence

UNKNOWN = "unknown"
RESERVED = "proprietary"

# Standard notices and opening sentences of public licences, by family.
TEMPLATES = {
    "MIT": [
        "Released under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
        "SPDX-License-Identifier: MIT",
    ],
    "Apache": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license "
        "agreements.",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "BSD": [
        "Distributed under the BSD 3-Clause License.",
        "Use of this source code is governed by a BSD-style license.",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        "SPDX-License-Identifier: BSD-3-Clause",
    ],
    "GPL": [
        "Licensed under the GNU General Public License, version 3.",
        "you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation",
        "SPDX-License-Identifier: GPL-3.0",
    ],
    "LGPL": [
        "Licensed under the GNU Lesser General Public License, version 2.1.",
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public "
        "License as published by the Free Software Foundation",
        "SPDX-License-Identifier: LGPL-2.1",
    ],
    "AGPL": [
        "Licensed under the GNU Affero General Public License, version 3.",
        "you can redistribute it and/or modify it under the terms of the GNU Affero General Public "
        "License as published by the Free Software Foundation",
        "SPDX-License-Identifier: AGPL-3.0",
    ],
    "MPL": [
        "Licensed under the Mozilla Public License 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ],
    "CC-BY": [
        "Licensed under CC BY 4.0.",
        "Licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "CC-BY-SA": [
        "Licensed under CC BY-SA 4.0.",
        "Text is available under the Creative Commons Attribution-ShareAlike License.",
        "Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "CC-BY-NC": [
        "Licensed under CC BY-NC 4.0.",
        "Licensed under CC BY-NC-SA 4.0.",
        "Licensed under CC BY-NC-ND 4.0.",
        "Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "CC-BY-ND": [
        "Licensed under CC BY-ND 4.0.",
        "Licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    ],
    "public-domain": [
        "This is free and unencumbered software released into the public domain.",
        "Dedicated to the public domain under CC0 1.0 Universal.",
    ],
    RESERVED: [
        "All rights reserved.",
        "No part of this publication may be reproduced without prior written permission.",
    ],
}

# Sentences that use licence vocabulary without granting or reserving any rights.
HARD_NEGATIVES = [
    "A driving license is required under the terms of the rental.",
    "The bar is licensed under the rules of the city.",
    "They studied at MIT and released the results under a new title.",
    "The Apache web server was released in version 2.0.",
    "The general public may use the commons free of charge.",
    "All seats are reserved, and all rights of way are marked.",
    "The GNU compiler is available for BSD and for Mozilla builds.",
    "Creative work needs attribution, as published by the foundation.",
    "Permission to modify the source is subject to the following conditions.",
    "Licensed under the Example Community License, version 1.",
]

# Words that carry no licence signal unless paired with an adjacent word.
STOP_WORDS = frozenset(
    "a all an and any are as at be by can for in into is it may more no not of on one or that the "
    "they this to under v was with without you".split()
)

_NOTICE_PREFIXES = [
    "",
    "",
    "",
    "this work is",
    "this file is",
    "the software is",
    "all content is",
]
_GRANT_VERBS = [
    "licensed",
    "released",
    "distributed",
    "available",
    "published",
    "provided",
]
_COPYRIGHT_LINE = "copyright c 2020 example authors"


def split_words(text: str) -> list[str]:
    """Split text into lowercase alphanumeric tokens."""
    return re.findall(r"[^\W_]+", text.lower())


def _augment_notice(words: list[str], family: str, rng: random.Random) -> list[str]:
    """Randomly reword a notice, change its numbers, drop words or add surrounding text."""
    if len(words) > 12 and rng.random() < 0.4:
        start = rng.randrange(len(words) // 2 + 1)
        words = words[start : start + (len(words) + 1) // 2]
    if words[0] in _GRANT_VERBS:
        words = [
            *rng.choice(_NOTICE_PREFIXES).split(),
            rng.choice([words[0], *_GRANT_VERBS]),
            *words[1:],
        ]
    words = [
        rng.choice("1234") if w.isdigit() and rng.random() < 0.2 else w for w in words
    ]
    if rng.random() < 0.2:
        words = ["licence" if word == "license" else word for word in words]
    if len(words) > 5 and rng.random() < 0.3:
        del words[rng.randrange(len(words))]
    if rng.random() < 0.3:
        # A copyright line often precedes a licence grant; the grant still determines the label.
        rights = (
            "all rights reserved" if family != UNKNOWN and rng.random() < 0.5 else ""
        )
        words = [*f"{_COPYRIGHT_LINE} {rights}".split(), *words]
    return [*words, *rng.sample(sorted(STOP_WORDS), rng.randrange(3))]


def generate_training_examples(
    templates: Mapping[str, Sequence[str]], n_per_template: int
) -> Iterator[tuple[str, str]]:
    """Yield ``(family, paragraph)`` pairs: augmented templates and an equal number of negatives.

    Each negative is either an augmented hard negative or a few random words from the templates.
    """
    rng = random.Random(0)
    notices = [
        (family, split_words(text))
        for family, texts in templates.items()
        for text in texts
    ]
    vocab = sorted({word for _, words in notices for word in words})
    for family, words in notices * n_per_template:
        yield family, " ".join(_augment_notice(words, family, rng))
        random_words = rng.choices(vocab, k=rng.randrange(1, 6))
        hard_negative = _augment_notice(
            split_words(rng.choice(HARD_NEGATIVES)), UNKNOWN, rng
        )
        yield UNKNOWN, " ".join(rng.choice([random_words, hard_negative]))
