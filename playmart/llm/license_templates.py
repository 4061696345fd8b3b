"""Default templates for license detection."""

from __future__ import annotations

from typing import NamedTuple

NOTICE_MIN_SIMILARITY = 0.8


class Template(NamedTuple):
    """A license text and its label. Matches may differ in up to ``1 - min_similarity`` of its words."""

    label: str
    text: str
    min_similarity: float = 1.0


# Short phrases that identify a license and must match word for word.
KEY_PHRASES = (
    Template("mit", "under the MIT license"),
    Template("apache-2", "Apache License, Version 2"),
    Template("cc-by-nc", "CC BY-NC"),
)

# Additional license names and the standard notices recommended by their publishers.
NOTICES = (
    Template("all-rights-reserved", "All rights reserved"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template("cc0", "CC0 1.0 Universal"),
    Template("gpl-2", "GNU General Public License, version 2"),
    Template("gpl-3", "GNU General Public License, version 3"),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, "
        "merge, publish, distribute, sublicense, and/or sell copies of the Software",
        NOTICE_MIN_SIMILARITY,
    ),
    Template(
        "apache-2",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this '
        "file except in compliance with the License. You may obtain a copy of the License at",
        NOTICE_MIN_SIMILARITY,
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        NOTICE_MIN_SIMILARITY,
    ),
    Template(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation",
        NOTICE_MIN_SIMILARITY,
    ),
    Template(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If "
        "a copy of the MPL was not distributed with this file, You can obtain one at",
        NOTICE_MIN_SIMILARITY,
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        NOTICE_MIN_SIMILARITY,
    ),
)

TEMPLATES = KEY_PHRASES + NOTICES
