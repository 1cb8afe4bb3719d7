"""License signatures: one label and one regular expression per line.

Patterns are matched against lowercased text with punctuation replaced by spaces, so "GPL-2.0" becomes "gpl 2 0". A
space matches the separator between two words, and ` ~` skips up to twelve words. Uppercase words are expanded from
`PATTERN_MACROS`. Labels are lowercase SPDX identifiers where available. The label `-` marks a pattern that grants no
license.
"""

PATTERN_MACROS = {
    "LICENSE": "licen[sc]e",
    "GRANTED": "(licen[sc]ed|released|distributed|available|published|provided|offered|shared)",
    "UNDER ": "under (the terms of )?(the |a |an )?",
    "VERSION ": "(version |ver |v |v)?",
    " NUMBERED": "( [1-4] [05])?",
    "NONCOMMERCIAL": "(noncommercial|non commercial)",
    "NODERIVATIVES": "(noderivs|noderivatives|no derivs|no derivatives|no derivative works)",
    "SHAREALIKE": "(sharealike|share alike)",
    "ANYNAME": "(gnu |cc )?(l?gpl|agpl|mit|bsd|apache|by|general public)( licen[sc]e)?",
}

# Negations and non-license usages, which suppress any match they overlap.
DENIALS = """
-                   not GRANTED UNDER ANYNAME
-                   no longer GRANTED UNDER ANYNAME
-                   never GRANTED UNDER ANYNAME
-                   cannot be GRANTED UNDER ANYNAME
-                   not covered by (the )?ANYNAME
-                   not subject to (the )?ANYNAME
-                   incompatible with (the )?ANYNAME
-                   compatible with (the )?ANYNAME
-                   unlike (the )?ANYNAME
-                   instead of (the )?ANYNAME
-                   not (yet )?in the public domain
-                   public domain (name|names|registry|registrar|suffix)
-                   mit LICENSE (plate|plates|office)
-                   cc by (email|e mail|mail|default|mistake|accident)
-                   (took|take|takes|taken|taking|some|little) artistic LICENSE
-                   (all|some) rights reserved (is|means|does)
"""

# Machine-readable SPDX tags.
TAGS = """
0bsd                spdx LICENSE identifier 0bsd
afl-3.0             spdx LICENSE identifier afl 3 0
agpl-3.0            spdx LICENSE identifier agpl 3 0( only| or later)?
apache-1.1          spdx LICENSE identifier apache 1 1
apache-2.0          spdx LICENSE identifier apache 2 0
artistic-2.0        spdx LICENSE identifier artistic 2 0
bsd-2-clause        spdx LICENSE identifier bsd 2 clause
bsd-3-clause        spdx LICENSE identifier bsd 3 clause
bsd-4-clause        spdx LICENSE identifier bsd 4 clause
bsl-1.0             spdx LICENSE identifier bsl 1 0
busl-1.1            spdx LICENSE identifier busl 1 1
cc0-1.0             spdx LICENSE identifier cc0 1 0
cddl                spdx LICENSE identifier cddl 1 [01]
epl-1.0             spdx LICENSE identifier epl 1 0
epl-2.0             spdx LICENSE identifier epl 2 0
eupl                spdx LICENSE identifier eupl 1 [012]
gfdl                spdx LICENSE identifier gfdl 1 [123]
gpl-2.0             spdx LICENSE identifier gpl 2 0( only)?
gpl-2.0-or-later    spdx LICENSE identifier gpl 2 0 or later
gpl-3.0             spdx LICENSE identifier gpl 3 0( only)?
gpl-3.0-or-later    spdx LICENSE identifier gpl 3 0 or later
isc                 spdx LICENSE identifier isc
lgpl-2.1            spdx LICENSE identifier lgpl 2 1( only| or later)?
lgpl-3.0            spdx LICENSE identifier lgpl 3 0( only| or later)?
mit                 spdx LICENSE identifier mit
mit-0               spdx LICENSE identifier mit 0
mpl-2.0             spdx LICENSE identifier mpl 2 0
ofl-1.1             spdx LICENSE identifier ofl 1 1
unlicense           spdx LICENSE identifier unlicense
zlib                spdx LICENSE identifier zlib
"""

# Excerpts from license texts and their standard headers.
CLAUSES = """
0bsd                distribute this software for any purpose with or without fee is hereby granted the software
agpl-3.0            gnu affero general public LICENSE as published by the free software foundation
agpl-3.0            remote network interaction use with the gnu general public LICENSE
apache-1.1          this product includes software developed by the apache software foundation
apache-2.0          licensed to the apache software foundation asf under one or more contributor
apache-2.0          apache LICENSE version 2 0 the LICENSE you may not use this file except in compliance
apache-2.0          terms and conditions for use reproduction and distribution
artistic-1.0        the intent of this document is to state the conditions under which a package may be copied
artistic-2.0        establishes the terms under which a given free software package may be copied
beerware            you think this stuff is worth it you can buy me a beer
blueoak-1.0.0       gives everyone as much permission to work with this software as possible
bsd                 redistribution and use in source and binary forms with or without modification are permitted
bsd-3-clause        neither the names? of ~ nor the names of (its |their )?contributors may be used to endorse
bsd-4-clause        all advertising materials mentioning features or use of this software must display
bsl-1.0             permission is hereby granted free of charge to any person or organization obtaining a copy
busl-1.1            effective on the change date or the fourth anniversary
cc0-1.0             has waived all copyright and related or neighbou?ring rights
cddl                subject to the terms of the common development and distribution LICENSE
commons-clause      does not grant to you the right to sell the software
elastic-2.0         you may not provide the software to third parties as a hosted or managed service
epl                 accompanying materials are made available under the terms of the eclipse
fsfap               copying and distribution of this file with or without modification are permitted in any medium
gfdl                with no invariant sections no front cover texts and no back cover texts
gpl-2.0             gnu general public LICENSE version 2 as published by the free software foundation
gpl-2.0-or-later    gnu general public LICENSE as published by ~ either version 2 ~ any later version
gpl-3.0             gnu general public LICENSE version 3 as published by the free software foundation
gpl-3.0             gnu general public LICENSE is a free copyleft LICENSE for software
gpl-3.0-or-later    gnu general public LICENSE as published by ~ either version 3 ~ any later version
hpnd                this software and its documentation for any purpose and without fee is hereby granted
isc                 distribute this software for any purpose with or without fee is hereby granted provided
json                the software shall be used for good not evil
lgpl-2.0            gnu library general public LICENSE as published by the free software foundation
lgpl-2.1            gnu lesser general public LICENSE as published by ~ version 2 1
lgpl-3.0            gnu lesser general public LICENSE as published by ~ version 3
lppl                distributed and or modified under the conditions of the latex project public LICENSE
mit                 permission is hereby granted free of charge to any person obtaining a copy of this software
mit                 this permission notice shall be included in all copies or substantial portions
mpl-1.1             the contents of this file are subject to the mozilla public LICENSE version 1 1
mpl-2.0             this source code form is subject to the terms of the mozilla public LICENSE
ms-pl               this LICENSE governs use of the accompanying software if you use the software you accept
ncsa                to deal with the software without restriction
ofl-1.1             neither the font software nor any of its individual components ~ may be sold by itself
openssl             this product includes software developed by the openssl project
postgresql          for any purpose without fee and without a written agreement is hereby granted
proprietary         unauthori[sz]ed (copying|reproduction|distribution) ~ is strictly prohibited
proprietary         no part of this (publication|book|work|document) may be reproduced
psf-2.0             this LICENSE agreement is between the python software foundation
sspl-1.0            you must make the service source code available via network download
unlicense           this is free and unencumbered software released into the public domain
zlib                the origin of this software must not be misrepresented
"""

# License URLs.
LINKS = """
agpl-3.0            gnu org licenses agpl( 3 0)?
apache-2.0          apache org licenses license 2 0
apache-2.0          opensource org licenses? apache 2 0
artistic-2.0        perlfoundation org artistic license (20|2 0)
bsd-2-clause        opensource org licenses? bsd 2 clause
bsd-3-clause        opensource org licenses? bsd 3 clause
bsl-1.0             boost org license 1 0
cc-by               creativecommons org licenses by NUMBERED
cc-by-nc            creativecommons org licenses by nc NUMBERED
cc-by-nc-nd         creativecommons org licenses by nc nd NUMBERED
cc-by-nc-sa         creativecommons org licenses by nc sa NUMBERED
cc-by-nd            creativecommons org licenses by nd NUMBERED
cc-by-sa            creativecommons org licenses by sa NUMBERED
cc0-1.0             creativecommons org publicdomain zero
cdla                cdla (dev|io) (permissive|sharing)
epl-1.0             eclipse org legal epl v10
epl-2.0             eclipse org legal epl (2 0|v20)
gfdl                gnu org (licenses|copyleft) fdl
gpl                 gnu org (licenses|copyleft) gpl
gpl-2.0             gnu org licenses (old licenses )?gpl 2 0
gpl-3.0             gnu org licenses gpl 3 0
isc                 opensource org licenses? isc
lgpl                gnu org (licenses|copyleft) (lgpl|lesser)
lgpl-2.1            gnu org licenses (old licenses )?lgpl 2 1
lgpl-3.0            gnu org licenses lgpl 3 0
mit                 opensource org licenses? mit( license)?
mit                 choosealicense com licenses mit
mpl-2.0             mozilla org (en us )?mpl 2 0
odbl-1.0            opendatacommons org licenses odbl
odc-by-1.0          opendatacommons org licenses by
ofl-1.1             scripts sil org ofl
ogl-uk              nationalarchives gov uk doc open government licence
pddl-1.0            opendatacommons org licenses pddl
public-domain       creativecommons org publicdomain mark
unlicense           unlicense org
wtfpl               wtfpl net
"""

# License names that include a version or variant.
VARIANTS = """
afl-3.0             academic free LICENSE (afl )?VERSION 3( 0)?
agpl-3.0            (gnu )?affero general public LICENSE VERSION 3( 0)?
agpl-3.0            (gnu )?agpl VERSION 3( 0)?
agpl-3.0            agplv3
apache-1.1          apache (software )?LICENSE VERSION 1 1
apache-2.0          apache (software )?LICENSE VERSION 2( 0)?
apache-2.0          apache VERSION 2( 0)? LICENSE
apache-2.0          (licence|licencia|licenza|lizenz) apache VERSION 2( 0)?
apsl-2.0            apple public source LICENSE VERSION 2( 0)?
artistic-2.0        artistic LICENSE VERSION 2( 0)?
0bsd                (zero|0) clause bsd
bsd-2-clause        bsd (2|two) clause
bsd-2-clause        (2|two) clause bsd
bsd-2-clause        simplified bsd LICENSE
bsd-2-clause        freebsd LICENSE
bsd-3-clause        bsd (3|three) clause
bsd-3-clause        (3|three) clause bsd
bsd-3-clause        (new|modified|revised) bsd LICENSE
bsd-4-clause        bsd (4|four) clause
bsd-4-clause        (original|old) bsd LICENSE
cc-by               cc by [1-4] [05]
cc-by               creative commons attribution NUMBERED
cc-by               creative commons namensnennung NUMBERED
cc-by               creative commons (paternité|atribución|reconocimiento|attribuzione) NUMBERED
cc-by-nc            cc by nc NUMBERED
cc-by-nc            (creative commons )?attribution NONCOMMERCIAL NUMBERED
cc-by-nc            (creative commons )?namensnennung (nicht kommerziell|keine kommerzielle nutzung)
cc-by-nc            (creative commons )?attribution pas d utilisation commerciale
cc-by-nc            (creative commons )?(atribución|reconocimiento) nocomercial
cc-by-nc-nd         cc by nc nd NUMBERED
cc-by-nc-nd         (creative commons )?attribution NONCOMMERCIAL NODERIVATIVES NUMBERED
cc-by-nc-sa         cc by nc sa NUMBERED
cc-by-nc-sa         (creative commons )?attribution NONCOMMERCIAL SHAREALIKE NUMBERED
cc-by-nd            cc by nd NUMBERED
cc-by-nd            (creative commons )?attribution NODERIVATIVES NUMBERED
cc-by-nd            (creative commons )?namensnennung keine bearbeitung(en)?
cc-by-sa            cc by sa NUMBERED
cc-by-sa            (creative commons )?attribution SHAREALIKE NUMBERED
cc-by-sa            (creative commons )?namensnennung weitergabe unter gleichen bedingungen
cc-by-sa            (creative commons )?attribution partage dans les mêmes conditions
cc-by-sa            (creative commons )?(atribución|reconocimiento) compartirigual
cc0-1.0             creative commons (zero|cc0)( 1 0)?
cc0-1.0             cc0 1 0( universal)?( public domain dedication)?
cdla-permissive     community data LICENSE agreement permissive
cdla-sharing        community data LICENSE agreement sharing
cecill-b            cecill b
cecill-c            cecill c
ecl-2.0             educational community LICENSE VERSION 2( 0)?
elastic-2.0         elastic LICENSE VERSION 2( 0)?
epl-1.0             eclipse public LICENSE VERSION 1( 0)?
epl-2.0             eclipse public LICENSE VERSION 2( 0)?
gpl-1.0             (gnu )?general public LICENSE VERSION 1( 0)?
gpl-2.0             (gnu )?general public LICENSE (gpl )?VERSION 2( 0)?
gpl-2.0             version 2 of the gnu general public LICENSE
gpl-2.0             (gnu )?gpl VERSION 2( 0)?
gpl-2.0             gplv2
gpl-2.0-or-later    (gnu )?general public LICENSE VERSION 2( 0)? or (any )?later
gpl-2.0-or-later    (gnu )?gpl VERSION 2( 0)? or (any )?later
gpl-2.0-or-later    gplv2 or (any )?later
gpl-3.0             (gnu )?general public LICENSE (gpl )?VERSION 3( 0)?
gpl-3.0             version 3 of the gnu general public LICENSE
gpl-3.0             (gnu )?gpl VERSION 3( 0)?
gpl-3.0             gplv3
gpl-3.0-or-later    (gnu )?general public LICENSE VERSION 3( 0)? or (any )?later
gpl-3.0-or-later    (gnu )?gpl VERSION 3( 0)? or (any )?later
gpl-3.0-or-later    gplv3 or (any )?later
lgpl-2.0            (gnu )?library general public LICENSE VERSION 2( 0)?
lgpl-2.1            (gnu )?lesser general public LICENSE VERSION 2 1
lgpl-2.1            (gnu )?lgpl VERSION 2 1
lgpl-2.1            lgplv2 1
lgpl-3.0            (gnu )?lesser general public LICENSE VERSION 3( 0)?
lgpl-3.0            (gnu )?lgpl VERSION 3( 0)?
lgpl-3.0            lgplv3
mit-0               mit no attribution( LICENSE)?
mpl-1.1             mozilla public LICENSE VERSION 1 1
mpl-2.0             mozilla public LICENSE VERSION 2( 0)?
mpl-2.0             mpl VERSION 2 0
mulanpsl-2.0        mulan (psl|permissive software license) VERSION 2
ofl-1.1             (sil )?open font LICENSE VERSION 1 1
osl-3.0             open software LICENSE (osl )?VERSION 3( 0)?
php-3.01            php LICENSE VERSION 3 01
polyform-nc         polyform NONCOMMERCIAL
zpl-2.1             zope public LICENSE (zpl )?VERSION 2 1
"""

# Unversioned license names.
NAMES = """
afl                 academic free LICENSE
agpl                (gnu )?affero (general public LICENSE|gpl)
apache              GRANTED UNDER apache( software)? LICENSE
apache              apache (licence|lizenz|software license)
apsl                apple public source LICENSE
artistic            artistic LICENSE
artistic            same terms as perl itself
beerware            (beerware|beer ware) license
bsd                 bsd (style )?licen[sc]ed?
bsl-1.0             boost software LICENSE
busl-1.1            business source LICENSE
cc                  creative commons (LICENSE|lizenz)
cc                  (licence|licencia|licenza) creative commons
cc0-1.0             cc0
cddl                common development and distribution LICENSE
cecill              cecill
cern-ohl            cern (ohl|open hardware LICENSE)
commons-clause      commons clause
cpl-1.0             common public LICENSE
dl-de               datenlizenz deutschland
epl                 eclipse public LICENSE
etalab              licence ouverte
eupl                european union public LICENSE
eupl                eupl
fal                 free art LICENSE
fal                 licence art libre
gfdl                (gnu )?free documentation LICENSE
gfdl                gfdl
gpl                 GRANTED UNDER (gnu )?gpl
gpl                 gnu (gpl|general public licence)
gpl                 licence publique générale gnu
gpl                 licencia pública general (de )?gnu
isc                 isc licen[sc]ed?
lgpl                (gnu )?(lesser|library) general public LICENSE
lgpl                lgpl
lppl                latex project public LICENSE
mit                 GRANTED UNDER mit LICENSE
mit                 mit (licence|licen[sc]ed|style LICENSE)
mit                 expat LICENSE
mit                 (licence|licencia|licenza) mit
mpl                 mozilla public LICENSE
ms-pl               microsoft public LICENSE
ms-rl               microsoft reciprocal LICENSE
ncsa                ncsa open source LICENSE
odbl-1.0            open database LICENSE
odbl-1.0            odbl
odc-by-1.0          open data commons attribution LICENSE
ofl                 (sil )?open font LICENSE
ogl-uk              open government licence
openrail            openrail( m)?
openssl             openssl LICENSE
pddl-1.0            public domain dedication and LICENSE
postgresql          postgresql LICENSE
proprietary         end user LICENSE agreement
proprietary         proprietary and confidential
psf-2.0             python software foundation LICENSE
public-domain       (released|dedicated|placed|is) (in|into|to) the public domain
ruby                ruby LICENSE
sspl-1.0            server side public LICENSE
unicode             unicode (inc )?LICENSE
unlicense           the unlicense
upl-1.0             universal permissive LICENSE
w3c                 w3c (software|document) (and document )?(notice and )?LICENSE
wtfpl               wtfpl
x11                 x11 LICENSE
zlib                zlib (libpng )?LICENSE
"""

# Phrases that are always reported, even when a higher-priority rule matches the same words.
BASE_PHRASES = """
apache              apache license
cc-by               cc by
gpl                 gnu general public license
mit                 mit license
"""

# Low-confidence indicators.
HINTS = """
copyleft            copyleft
non-commercial      for (personal (and |or )?)?NONCOMMERCIAL (use|purposes) only
non-commercial      not for commercial use
proprietary         all rights reserved
proprietary         alle rechte vorbehalten
proprietary         tous droits réservés
proprietary         todos los derechos reservados
proprietary         tutti i diritti riservati
public-domain       public domain
public-domain       domaine public
public-domain       dominio público
public-domain       gemeinfrei
research-only       for (academic )?research (use|purposes) only
"""

# (tier name, confidence score, rules), from highest to lowest priority.
TIERS = (
    ("denial", 0.0, DENIALS),
    ("tag", 1.0, TAGS),
    ("clause", 0.95, CLAUSES),
    ("link", 0.9, LINKS),
    ("variant", 0.85, VARIANTS),
    ("name", 0.7, NAMES),
    ("base", 0.6, BASE_PHRASES),
    ("hint", 0.3, HINTS),
)
