"""Licenses as texts name them, and the texts of the licenses themselves, by SPDX identifier."""

from __future__ import annotations

import re
from pathlib import Path

# Notices as they are written above files and below texts.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0"],
    "BSD-text": ["Redistribution and use in source and binary forms, with or without modification, are permitted "
                 "provided that the following conditions are met"],
    "CC-BY-4.0": ["This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0"],
    "GPL-3.0-only": ["This work is licensed under the GNU General Public License, version 3"],
    "MIT-text": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                 "associated documentation files"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
}

# A name that gives five words with "under the" before it needs no verb to be told from other text.
_VERBS = ("released", "licensed", "distributed", "available", "published", "provided", "covered")

_NAMES = {
    "MIT": ["MIT License", "MIT/X11 License", "Expat License"],
    "ISC": ["ISC License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License", "FreeBSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License", "Revised BSD License"],
    "Apache-2.0": ["Apache License, Version 2", "Apache License 2", "Apache License v2", "Apache 2 License", "Apache 2.0 License",
                   "Apache Software License, Version 2"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal", "Creative Commons Zero v1.0 Universal", "Creative Commons CC0 1.0 Universal"],
    **{f"MPL-{v}": [f"Mozilla Public License, version {v}", f"Mozilla Public License, v. {v}", f"Mozilla Public License {v}", f"MPL {v}"]
       for v in ("1.1", "2.0")},
}

_GNU = {
    "GPL": (("GNU General Public License", "GNU GPL", "GPL"), ("1", "2", "3")),
    "LGPL": (("GNU Lesser General Public License", "GNU Library General Public License", "GNU LGPL", "LGPL"), ("2", "2.1", "3")),
    "AGPL": (("GNU Affero General Public License", "GNU AGPL", "AGPL"), ("3",)),
}

_CREATIVE_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
                     "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
                     "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}

# Where the terms of the Affero license differ from those of the GNU General Public License, version 3.
_AFFERO = [
    ("GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
    ('"This License" refers to version 3 of the GNU General', '"This License" refers to version 3 of the GNU Affero General'),
    ("13. Use with the GNU Affero General Public License.",
     "13. Remote Network Interaction; Use with the GNU General Public License. Notwithstanding any other provision of this License, "
     "if you modify the Program, your modified version must prominently offer all users interacting with it remotely through a "
     "computer network (if your version supports such interaction) an opportunity to receive the Corresponding Source of your "
     "version by providing access to the Corresponding Source from a network server at no charge, through some standard or "
     "customary means of facilitating copying of software."),
    ("under version 3 of the GNU Affero General Public License into", "under version 3 of the GNU General Public License into"),
]


def _wordings(name: str) -> list[str]:
    """A license's name as part of a sentence, where this gives five words or more."""
    found = []
    for under in ("under the", "under a", "under", "the terms of the"):
        words = f"{under} {name}"
        size = len(re.findall(r"\w+", words))
        if size >= 4:
            found += [words] if size > 4 else [f"{verb} {words}" for verb in _VERBS]
    return found


def _texts() -> dict[str, list[str]]:
    """Whole license texts, and their terms alone where these are marked."""
    texts = {file.stem: " ".join(file.read_text(encoding="utf-8").split())
             for file in sorted((Path(__file__).parent / "license_texts").glob("*.txt"))}
    affero = texts["GPL-3.0"]
    for old, new in _AFFERO:
        affero = affero.replace(old, new)
    texts["AGPL-3.0"] = affero
    found = {}
    for name, text in texts.items():
        start, end = text.find("TERMS AND CONDITIONS"), text.find("END OF TERMS AND CONDITIONS")
        found[f"{name}-text"] = [text, text[start:end]] if 0 <= start < end else [text]
    return found


def license_wordings() -> dict[str, list[str]]:
    """All wordings of every notice and license text."""
    found = {name: list(wordings) for name, wordings in NOTICES.items()}

    def add(license_id: str, wordings: list[str]) -> None:
        found.setdefault(license_id, []).extend(wordings)

    for license_id, names in _NAMES.items():
        for name in names:
            add(license_id, _wordings(name))
    for family, (names, versions) in _GNU.items():
        for v in versions:
            full = v if "." in v else f"{v}.0"
            for name in names:
                for version in (f"{name} version {v}", f"{name} v{v}", f"{name} {v}", *[f"{name}v{v}"] * name.endswith("GPL")):
                    add(f"{family}-{full}-only", _wordings(version))
                    for later in ("or later", "or any later version", "or (at your option) any later version"):
                        add(f"{family}-{full}-or-later", _wordings(f"{version} {later}"))
                if len(name.split()) > 2:
                    add(f"{family}-{full}-only", [f"under version {v} of the {name}", f"the terms of version {v} of the {name}",
                                                  f"the terms of the {name} as published by the Free Software Foundation, version {v}"])
                    add(f"{family}-{full}-or-later", [
                        f"the terms of the {name} as published by the Free Software Foundation, either version {v} of the License, or "
                        "(at your option) any later version"])
    for short, long in _CREATIVE_COMMONS.items():
        for v in ("2.0", "2.5", "3.0", "4.0"):
            for name in (f"CC {short} {v}", f"CC-{short} {v} license", f"Creative Commons {long} {v}",
                         f"Creative Commons {long} {v} International License", f"Creative Commons {long} {v} Unported License"):
                add(f"CC-{short}-{v}", _wordings(name))
    for license_id, wordings in _texts().items():
        add(license_id, wordings)
    return {name: list(dict.fromkeys(wordings)) for name, wordings in found.items()}
