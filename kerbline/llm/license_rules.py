"""Licence signature rules: names, identifiers, URLs and distinctive sentences.

Patterns match whole words in normalized text, where A-Z are lowercased and each run of ASCII punctuation
and whitespace becomes one space. For example, "Apache License, Version 2.0" becomes "apache license version 2 0".
"""

from __future__ import annotations

from typing import NamedTuple


class Rule(NamedTuple):
    """A pattern with its label and a priority from 0 to 100. A rule without a label only suppresses other matches."""

    label: str | None
    priority: int
    pattern: str


def _rules(priority: int, table: str) -> tuple[Rule, ...]:
    """Parse "label pattern" lines into rules. LICENSE matches either spelling; V is an optional version prefix."""
    expanded = table.replace("LICENSE", "licen[cs]e").replace(
        "V", "(version |ver |v ?)?"
    )
    lines = (line.split(maxsplit=1) for line in expanded.strip().splitlines())
    return tuple(
        Rule(None if label == "-" else label, priority, pattern)
        for label, pattern in lines
    )


# Statements that a licence does not apply, and false positives that resemble licence names.
NEGATION_RULES = _rules(
    100,
    r"""
    - not (licen[cs]ed|released|distributed|available|published) under( the| an?)?( terms of the)? [^ ]+
    - no longer (licen[cs]ed|released|distributed|available) under( the| an?)? [^ ]+
    - not covered by( the| an?)? [^ ]+
    - (in)?compatible with( the)? (gnu|apache|mit|bsd|[al]?gpl)
    - not in the public domain
    - mit LICENSE plates?
    """,
)

# Sentences from the licences' own texts and standard notices.
LICENSE_TEXT_RULES = _rules(
    95,
    r"""
    mit permission is hereby granted free of charge to any person obtaining a copy of this software
    mit the above copyright notice and this permission notice shall be included in all copies or substantial portions
    x11 the name of the x consortium shall not be used in advertising
    isc permission to use copy modify and( or)? distribute this software for any purpose with or without fee
    0bsd permission to use copy modify and or distribute( [^ ]+){9} is hereby granted the software is provided
    bsd redistribution and use in source and binary forms with or without modification are permitted
    bsd redistributions of source code must retain the above copyright notice
    bsd-3-clause neither the name of( [^ ]+){1,12} nor the names of its contributors may be used to endorse
    bsd-4-clause all advertising materials mentioning features or use of this software must display
    bsd-3-clause-clear no express or implied licenses to any party s patent rights are granted by this license
    apache-2.0 licensed to the apache software foundation asf under one or more contributor license agreements
    apache-2.0 terms and conditions for use reproduction and distribution
    apache-1.1 this product includes software developed by the apache software foundation
    gpl-2.0 the licenses for most software are designed to take away your freedom to share and change it
    gpl-3.0 the gnu general public license is a free copyleft license for software and other kinds of works
    lgpl this library is free software you can redistribute it and or modify it
    agpl-3.0 specifically designed to ensure cooperation with the community in the case of network server software
    gfdl with no invariant sections no front cover texts and no back cover texts
    fsfap copying and distribution of this file with or without modification are permitted in any medium
    fsful the free software foundation gives unlimited permission to copy
    mpl-2.0 if a copy of the mpl was not distributed with this file
    zlib altered source versions must be plainly marked as such
    zlib the origin of this software must not be misrepresented
    bsl-1.0 permission is hereby granted free of charge to any person or organization obtaining a copy
    unlicense this is free and unencumbered software released into the public domain
    wtfpl you just do what the [^ ]+ you want to
    beerware you can buy me a beer in return
    json the software shall be used for good not evil
    openssl this product includes software developed by the openssl project
    postgresql without fee and without a written agreement is hereby granted
    ofl permission is hereby granted free of charge to any person obtaining a copy of the font software
    ms-pl this license governs use of the accompanying software if you use the software you accept this license
    cc0-1.0 has waived all copyright and related or neighbou?ring rights
    blessing the author disclaims copyright to this source code
    unicode permission is hereby granted free of charge to any person obtaining a copy of( the unicode)? data files
    commons-clause does not grant to you the right to sell the software
    elastic-2.0 you may not provide the software to third parties as a hosted or managed service
    classpath-exception the copyright holders of this library give you permission to link this library
    ogl-uk contains public sector information licensed under the open government licence
    proprietary unauthori[sz]ed (copying|reproduction|distribution)( [^ ]+){0,8} is( strictly)? prohibited
    proprietary no part of this (publication|book|work|document|website) may be reproduced
    proprietary may not be published broadcast rewritten or redistributed
    no-ai-training may not be used (to train|for training|for the training of) (ai|artificial intelligence|models)
    no-ai-training text and data mining( rights)? (is|are)( expressly)? (reserved|prohibited)
    """,
)

# Names, identifiers and URLs that specify a version.
VERSION_RULES = _rules(
    85,
    r"""
    agpl-3.0 (gnu )?affero general public LICENSE( agpl)? V3( 0)?
    agpl-3.0 (gnu )?affero general public LICENSE as published by the free software foundation( either)? V3
    agpl-3.0 (gnu )?agpl ?V3( 0)?
    agpl-1.0 agpl ?V1( 0)?
    lgpl-3.0 (gnu )?lesser general public LICENSE( lgpl)? V3( 0)?
    lgpl-3.0 (gnu )?lesser general public LICENSE as published by the free software foundation( either)? V3
    lgpl-3.0 (gnu )?lgpl ?V3( 0)?
    lgpl-2.1 (gnu )?lesser general public LICENSE( lgpl)? V2( 1)?
    lgpl-2.1 (gnu )?lesser general public LICENSE as published by the free software foundation( either)? V2( 1)?
    lgpl-2.1 (gnu )?lgpl ?V2 1
    lgpl-2.0 (gnu )?library general public LICENSE( as published by the free software foundation( either)?)? V2
    lgpl-2.0 (gnu )?lgpl ?V2( 0)?
    gpl-3.0 (gnu )?general public LICENSE( gpl)? V3( 0)?
    gpl-3.0 (gnu )?general public LICENSE as published by the free software foundation( either)? V3
    gpl-3.0 version 3 of the gnu general public LICENSE
    gpl-3.0 (gnu )?gpl ?V3( 0)?
    gpl-2.0 (gnu )?general public LICENSE( gpl)? V2( 0)?
    gpl-2.0 (gnu )?general public LICENSE as published by the free software foundation( either)? V2
    gpl-2.0 version 2 of the gnu general public LICENSE
    gpl-2.0 (gnu )?gpl ?V2( 0)?
    gpl-1.0 (gnu )?general public LICENSE version 1
    gpl-1.0 (gnu )?gpl ?V1( 0)?
    gfdl-1.3 gnu free documentation LICENSE V1 3
    gfdl-1.3 gfdl V1 3
    gfdl-1.2 gnu free documentation LICENSE V1 2
    gfdl-1.2 gfdl V1 2
    gfdl-1.1 gnu free documentation LICENSE V1 1
    apache-2.0 apache( software)?( LICENSE)? V2( 0)?
    apache-2.0 apache org licenses license 2 0
    apache-1.1 apache( software)?( LICENSE)? V1 1
    mpl-2.0 mozilla public LICENSE( mpl)? V2( 0)?
    mpl-2.0 mpl ?V2( 0)?
    mpl-1.1 mozilla public LICENSE( mpl)? V1 1
    mpl-1.1 mpl V1 1
    epl-2.0 eclipse public LICENSE V2( 0)?
    epl-2.0 epl V2 0
    epl-1.0 eclipse public LICENSE V1( 0)?
    epl-1.0 epl V1 ?0
    cddl-1.1 common development and distribution LICENSE( cddl)? V1 1
    cddl-1.1 cddl V1 1
    cddl-1.0 common development and distribution LICENSE( cddl)? V1 0
    cddl-1.0 cddl V1 0
    cpl-1.0 common public LICENSE V1 0
    eupl-1.2 european union public LICENSE( eupl)? V1 2
    eupl-1.2 eupl V1 2
    eupl-1.1 european union public LICENSE( eupl)? V1 1
    eupl-1.1 eupl V1 1
    artistic-2.0 artistic( LICENSE)? V2 0
    artistic-1.0 artistic( LICENSE)? V1 0
    afl-3.0 academic free LICENSE( afl)? V3( 0)?
    afl-2.1 academic free LICENSE( afl)? V2 1
    osl-3.0 open software LICENSE( osl)? V3( 0)?
    osl-3.0 osl 3 0
    ecl-2.0 educational community LICENSE V2( 0)?
    apsl-2.0 apple public source LICENSE V2( 0)?
    bsl-1.0 boost software LICENSE V1 0
    bsl-1.0 boost org license 1 0
    busl-1.1 business source LICENSE V1 1
    busl-1.1 busl 1 1
    sspl-1.0 server side public LICENSE V1( 0)?
    sspl-1.0 sspl ?V1( 0)?
    elastic-2.0 elastic LICENSE V2( 0)?
    upl-1.0 universal permissive LICENSE( upl)? V1 0
    lppl-1.3 latex project public LICENSE( either)? V1 3[abc]?
    lppl-1.3 lppl V1 3[abc]?
    ofl-1.1 (sil )?open font LICENSE V1 1
    ofl-1.1 ofl V1 1
    php-3.01 php LICENSE V3 01
    php-3.01 version 3 01 of the php LICENSE
    python-2.0 python software foundation LICENSE V2
    zpl-2.1 zope public LICENSE( zpl)? V2 1
    cecill-2.1 cecill V2 1
    mulanpsl-2.0 mulan ?psl V2( 0)?
    blueoak-1.0.0 blue oak model LICENSE V1 0 0
    odbl-1.0 open database LICENSE( odbl)? V1 0
    odbl-1.0 odbl V1 0
    odc-by-1.0 odc by V1 0
    cdla-permissive-2.0 cdla permissive V2 0
    cdla-sharing-1.0 cdla sharing V1 0
    ogl-uk-3.0 open government licence V3( 0)?
    etalab-2.0 licence ouverte( open licence)? V2 0
    dl-de-by-2.0 datenlizenz deutschland( [^ ]+)? namensnennung( [^ ]+)? V2 0
    bsd-2-clause bsd (2|two) clause( simplified)?( LICENSE)?
    bsd-2-clause (2|two) clause bsd( LICENSE)?
    bsd-2-clause (simplified |free)bsd LICENSE
    bsd-3-clause bsd (3|three) clause( new or revised)?( LICENSE)?
    bsd-3-clause (3|three) clause bsd( LICENSE)?
    bsd-3-clause (new|modified|revised) bsd LICENSE
    bsd-3-clause-clear bsd 3 clause clear( LICENSE)?
    bsd-4-clause bsd (4|four) clause( LICENSE)?
    bsd-4-clause (original|old|4 clause) bsd LICENSE
    0bsd (zero clause bsd|bsd zero clause|0bsd) LICENSE
    mit-0 mit (no attribution|0 LICENSE)
    cc0-1.0 cc0 1 0( universal)?
    cc0-1.0 creativecommons org publicdomain zero 1 0
    cc-pdm-1.0 creativecommons org publicdomain mark 1 0
    cc-by-4.0 cc by V4 0
    cc-by-4.0 creative commons attribution V4 0
    cc-by-4.0 creativecommons org licenses by 4 0
    cc-by-3.0 cc by V3 0
    cc-by-3.0 creative commons attribution V3 0
    cc-by-3.0 creativecommons org licenses by 3 0
    cc-by-2.5 cc by V2 5
    cc-by-2.0 cc by V2 0
    cc-by-sa-4.0 cc by sa V4 0
    cc-by-sa-4.0 (creative commons )?attribution share ?alike( LICENSE)? V4 0
    cc-by-sa-4.0 creativecommons org licenses by sa 4 0
    cc-by-sa-3.0 cc by sa V3 0
    cc-by-sa-3.0 (creative commons )?attribution share ?alike( LICENSE)? V3 0
    cc-by-sa-3.0 creativecommons org licenses by sa 3 0
    cc-by-nc-4.0 cc by nc V4 0
    cc-by-nc-4.0 (creative commons )?attribution non ?commercial V4 0
    cc-by-nc-4.0 creativecommons org licenses by nc 4 0
    cc-by-nc-3.0 cc by nc V3 0
    cc-by-nd-4.0 cc by nd V4 0
    cc-by-nd-4.0 (creative commons )?attribution no ?derivatives V4 0
    cc-by-nc-sa-4.0 cc by nc sa V4 0
    cc-by-nc-sa-4.0 (creative commons )?attribution non ?commercial share ?alike V4 0
    cc-by-nc-sa-3.0 cc by nc sa V3 0
    cc-by-nc-nd-4.0 cc by nc nd V4 0
    cc-by-nc-nd-4.0 (creative commons )?attribution non ?commercial no ?derivatives V4 0
    cc-by-nc-nd-3.0 cc by nc nd V3 0
    """,
)

# The four most common names, matched verbatim.
BASE_PHRASE_RULES = _rules(
    70,
    """
    gpl gnu general public license
    apache apache license
    cc-by cc by
    mit mit license
    """,
)

# Other names, identifiers and URLs without a version.
NAME_RULES = _rules(
    70,
    r"""
    agpl (gnu )?affero general public LICENSE
    agpl gnu (agpl|affero gpl)
    lgpl (gnu )?(lesser|library) general public LICENSE
    lgpl lesser gnu general public LICENSE
    lgpl gnu (lgpl|lesser gpl)
    gpl gnu (general public licence|public LICENSE|gpl)
    gpl gnu org (licenses|copyleft) gpl
    gfdl gnu free documentation LICENSE
    apache apache (licence|software LICENSE)
    mit mit (licence|licen[cs]ed|style LICENSE)
    mit opensource org licenses? mit
    mit spdx license identifier mit
    mit expat LICENSE
    x11 x11 LICENSE
    isc isc LICENSE
    bsd bsd( style)? LICENSE
    mpl mozilla public LICENSE
    npl netscape public LICENSE
    epl eclipse public LICENSE
    edl eclipse distribution LICENSE
    cddl common development and distribution LICENSE
    cpal common public attribution LICENSE
    ipl ibm public LICENSE
    spl sun public LICENSE
    qpl q public LICENSE
    rpl reciprocal public LICENSE
    eupl european union public LICENSE
    cecill-b cecill b
    cecill-c cecill c
    artistic (perl|clarified) artistic LICENSE
    artistic under the same terms as perl itself
    afl academic free LICENSE
    osl open software LICENSE
    ncsa university of illinois ncsa open source LICENSE
    nasa nasa open source agreement
    ms-pl microsoft public LICENSE
    ms-rl microsoft reciprocal LICENSE
    zlib zlib( libpng)? LICENSE
    bsl-1.0 boost software LICENSE
    postgresql postgresql LICENSE
    openssl openssl LICENSE
    openldap openldap public LICENSE
    python python software foundation LICENSE
    ruby ruby LICENSE
    vim vim LICENSE
    sleepycat sleepycat LICENSE
    w3c w3c (software|document)( and document)?( notice and)? LICENSE
    unicode unicode( inc)? LICENSE
    unlicense the unlicense
    unlicense unlicense org
    wtfpl wtfpl
    beerware beer ?ware LICENSE
    ofl (sil )?open font LICENSE
    lppl latex project public LICENSE
    cern-ohl cern open hardware LICENSE
    hippocratic hippocratic LICENSE
    polyform-noncommercial polyform noncommercial
    polyform-small-business polyform small business
    commons-clause commons clause
    sspl server side public LICENSE
    busl business source LICENSE
    fsl functional source LICENSE
    openrail (creativeml|bigscience|bigcode) open ?rail
    rail responsible ai LICENSE
    llvm-exception with llvm exceptions?
    gcc-exception gcc runtime library exception
    classpath-exception classpath exception
    odbl open database LICENSE
    odc-by open data commons attribution LICENSE
    pddl public domain dedication and LICENSE
    cdla community data LICENSE agreement
    ogl-uk open government licence
    ogl-canada open government licence( [^ ]+)? canada
    nlod norwegian licence for open government data
    opl open publication LICENSE
    open-game open game LICENSE
    fal free art LICENSE
    fal licence art libre
    cc0-1.0 creative commons (zero|cc0)
    cc-by creative commons attribution
    cc-by creativecommons org licenses by
    cc-by creative commons (namensnennung|atribución|reconocimiento|paternité)
    cc-by-sa cc by sa
    cc-by-sa (creative commons )?attribution share ?alike
    cc-by-sa creativecommons org licenses by sa
    cc-by-sa (creative commons )?namensnennung weitergabe unter gleichen bedingungen
    cc-by-sa (creative commons )?attribution partage dans les mêmes conditions
    cc-by-sa (creative commons )?atribución compartir ?igual
    cc-by-nc cc by nc
    cc-by-nc (creative commons )?attribution non ?commercial
    cc-by-nc creativecommons org licenses by nc
    cc-by-nc (creative commons )?namensnennung nicht ?kommerziell
    cc-by-nc (creative commons )?attribution pas d utilisation commerciale
    cc-by-nc (creative commons )?atribución no ?comercial
    cc-by-nd cc by nd
    cc-by-nd (creative commons )?attribution no ?deriv(ative)?s
    cc-by-nd creativecommons org licenses by nd
    cc-by-nc-sa cc by nc sa
    cc-by-nc-sa (creative commons )?attribution non ?commercial share ?alike
    cc-by-nc-sa creativecommons org licenses by nc sa
    cc-by-nc-nd cc by nc nd
    cc-by-nc-nd (creative commons )?attribution non ?commercial no ?deriv(ative)?s
    cc-by-nc-nd creativecommons org licenses by nc nd
    public-domain (released|placed|dedicated|is) (in|into|to) the public domain
    public-domain no known copyright restrictions
    us-government-work work of the (united states|u s|us)( federal)? government
    """,
)

# Phrases that hint at terms without naming them.
HINT_RULES = _rules(
    40,
    r"""
    all-rights-reserved all rights reserved
    all-rights-reserved alle rechte vorbehalten
    all-rights-reserved tous droits réservés
    all-rights-reserved todos los derechos reservados
    all-rights-reserved todos os direitos reservados
    all-rights-reserved tutti i diritti riservati
    all-rights-reserved alle rechten voorbehouden
    creative-commons creative commons
    creative-commons some rights reserved
    proprietary proprietary and confidential
    proprietary confidential and proprietary
    proprietary end user LICENSE agreement
    proprietary for internal use only
    non-commercial for (personal )?non ?commercial (use|purposes) only
    non-commercial not for commercial use
    research-only for (academic )?research (use|purposes) only
    agpl agpl
    lgpl lgpl
    gpl under( the)? gpl
    """,
)

RULES = (
    *NEGATION_RULES,
    *LICENSE_TEXT_RULES,
    *VERSION_RULES,
    *BASE_PHRASE_RULES,
    *NAME_RULES,
    *HINT_RULES,
)
