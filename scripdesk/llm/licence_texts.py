"""Training text for the licence classifier: names and excerpts by family, notice templates and negative examples."""

from __future__ import annotations

# Names and identifiers used for each licence family.
LICENCE_NAMES = {
    "agpl": ("GNU Affero General Public License", "GNU AGPL", "AGPL-3.0", "AGPLv3"),
    "apache": ("Apache License, Version 2.0", "Apache License", "Apache-2.0"),
    "bsd": ("BSD License", "BSD-2-Clause", "BSD-3-Clause", "BSD-style license"),
    "cc-by": (
        "CC BY 3.0",
        "CC BY 4.0",
        "Creative Commons Attribution 4.0",
        "Creative Commons Attribution License",
    ),
    "cc-by-nc": (
        "CC BY-NC",
        "CC BY-NC 4.0",
        "CC BY-NC-ND",
        "CC BY-NC-SA",
        "Creative Commons Attribution-NonCommercial",
    ),
    "cc-by-nd": (
        "CC BY-ND",
        "CC BY-ND 4.0",
        "Creative Commons Attribution-NoDerivatives",
    ),
    "cc-by-sa": ("CC BY-SA", "CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike"),
    "gpl": (
        "GNU General Public License",
        "GNU GPL",
        "GPL-2.0",
        "GPL-3.0",
        "GPLv2",
        "GPLv3",
    ),
    "lgpl": ("GNU Lesser General Public License", "GNU LGPL", "LGPL-2.1", "LGPL-3.0"),
    "mit": ("MIT License", "Expat License"),
    "mpl": ("Mozilla Public License", "MPL-2.0"),
    "public-domain": ("CC0", "CC0 1.0 Universal", "Unlicense"),
}

# Sentences from the licences' own texts and standard notices.
LICENCE_EXCERPTS = {
    "apache": (
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        'distributed on an "AS IS" BASIS',
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files",
        "SPDX-License-Identifier: MIT",
    ),
    "mpl": (
        "If a copy of the MPL was not distributed with this file, You can obtain one at",
    ),
    "proprietary": (
        "All rights reserved",
        "No part of this publication may be reproduced without prior written permission",
        "Proprietary and confidential",
        "Unauthorized copying of this file is strictly prohibited",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain",
        "dedicated to the public domain",
    ),
}

# Grant templates are filled with a licence name, and notice templates with an excerpt.
GRANT_TEMPLATES = (
    "Licensed under the {}.",
    "Licensed under {}.",
    "Released under the {}.",
    "Distributed under the terms of the {}, see the file COPYING.",
    "This work is licensed under a {} license.",
    "This project is licensed under the {}, version 2 or later.",
    "This file is subject to the terms of the {}, version 3.",
    "You can redistribute it and/or modify it under the terms of the {} as published.",
    "Text is available under {}; additional terms may apply.",
    "Use of this source code is governed by a {}.",
    "License: {}",
    "SPDX-License-Identifier: {}",
)
NOTICE_TEMPLATES = (
    "{}.",
    "Copyright 2020 the authors. {}.",
    "(c) 1999 the publisher. {}.",
    "Notice: {}.",
    "{}, see below.",
)

# Negative examples that use licence vocabulary but grant no licence. Mention templates are filled with a licence name.
MENTION_TEMPLATES = (
    "We compared the {} with other licenses.",
    "What does the {} mean for a small company?",
    "The history of the {} is a long one.",
    "This is not licensed under the {}.",
)
HARD_NEGATIVES = (
    "A driving license is required under the law.",
    "All seats are reserved for members.",
    "Human rights apply to all.",
    "Permission was granted to build the school.",
    "She studied at MIT and works on Apache Spark.",
    "The general public is welcome, free of charge.",
    "The prisoner was released under the terms of the treaty.",
    "The pub is licensed to sell wine.",
    "Version 2.0 of this work was released in May.",
)
