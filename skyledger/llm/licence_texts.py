"""Default text templates for the licence scanner, mapped to their licence labels."""

from skyledger.llm import licence_bodies as bodies

# Phrases that require an exact word-for-word match.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Common one-line notices and the opening words of standard licence headers.
SHORT_NOTICES = {
    "Licensed under the Apache License, Version 2.0": "apache-2.0",
    "You may not use this file except in compliance with the License. You may obtain a copy of"
    " the License at": "apache-2.0",
    "Released under the MIT License": "mit",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"
    " and associated documentation files, to deal in the Software without restriction": "mit",
    "Redistribution and use in source and binary forms, with or without modification, are"
    " permitted provided that the following conditions are met": "bsd",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
    " without fee is hereby granted": "isc",
    "Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0": "mpl-2.0",
    "GNU General Public License, version 2": "gpl-2.0",
    "GNU General Public License, version 3": "gpl-3.0",
    "under the terms of the GNU General Public License as published by the Free Software"
    " Foundation; either version 2 of the License": "gpl-2.0",
    "under the terms of the GNU General Public License as published by the Free Software"
    " Foundation, either version 3 of the License": "gpl-3.0",
    "GNU Lesser General Public License": "lgpl",
    "GNU Affero General Public License": "agpl",
    "This is free and unencumbered software released into the public domain": "unlicense",
    "CC0 1.0 Universal": "cc0",
    "CC BY-NC": "cc-by-nc",
    "CC BY-ND": "cc-by-nd",
    "CC BY-SA": "cc-by-sa",
    "CC BY-NC-ND": "cc-by-nc-nd",
    "CC BY-NC-SA": "cc-by-nc-sa",
    "Creative Commons Attribution 4.0 International": "cc-by",
    "Creative Commons Attribution-NonCommercial": "cc-by-nc",
    "Creative Commons Attribution-ShareAlike": "cc-by-sa",
}

# Full licences, headers and sections that also appear on their own. The Unlicense and the LGPL and
# AGPL headers are included so they are not misclassified as the similar MIT terms and GPL headers.
FULL_TEXTS = {
    bodies.APACHE_TERMS + bodies.APACHE_APPENDIX + bodies.APACHE_HEADER: "apache-2.0",
    bodies.APACHE_TERMS: "apache-2.0",
    bodies.APACHE_HEADER: "apache-2.0",
    bodies.MIT_GRANT + bodies.MIT_TERMS: "mit",
    bodies.MIT_TERMS: "mit",
    bodies.BSD_TWO_CLAUSES + bodies.BSD_DISCLAIMER: "bsd",
    bodies.BSD_TWO_CLAUSES + bodies.BSD_THIRD_CLAUSE + bodies.BSD_DISCLAIMER: "bsd",
    bodies.ISC: "isc",
    bodies.UNLICENSE: "unlicense",
    bodies.MPL_HEADER: "mpl-2.0",
    bodies.GPL_2_HEADER: "gpl-2.0",
    bodies.GPL_3_HEADER: "gpl-3.0",
    bodies.LGPL_2_HEADER: "lgpl",
    bodies.LGPL_2_1_HEADER: "lgpl",
    bodies.GPL_3_HEADER.replace("GNU", "GNU Lesser"): "lgpl",
    bodies.GPL_3_HEADER.replace("GNU", "GNU Affero"): "agpl",
}

NOTICES = SHORT_NOTICES | FULL_TEXTS
