"""License signatures: label, keyword and regular expression, in order of priority.

Texts are matched as lower-case words joined by single spaces, without punctuation.  A rule is only tried on
texts that hold its keyword, and a match starts and ends at word boundaries.
"""

# Sentences of license texts and notices.  They name a license beyond doubt, also where they hold another one's name.
NOTICES = r"""
mit            granted      permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
mit            sublicense   use copy modify merge publish distribute sublicense and or sell copies of the software
mit-0          granted      permission is hereby granted free of charge .{0,200} without restriction .{0,160} to do so the software is provided
isc            permission   permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
0bsd           permission   permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted the software
apache         licensed     licensed under the apache license( version \d( \d)?)?( the license)?
apache         compliance   you may not use this file except in compliance with the license you may obtain a copy of the license at
apache         licenses     (https? )?www apache org licenses license \d \d
bsd            redistribution redistributions? (of|in) (source|binary)( form)? (code )?must (retain|reproduce) the above copyright notice
bsd-3-clause   endorse      neither the name of .{1,80} may be used to endorse or promote products derived from this software
bsd-4-clause   advertising  all advertising materials mentioning features or use of this software must display the following acknowledge?ment
gpl            redistribute you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation
gpl            either       either version \d of the license or at your option any later version
gpl-3.0        license      (licensed|released|distributed) under the( terms of the)? gnu general public license( gpl)?( version| v)? ?3( 0)?
gpl-2.0        license      (licensed|released|distributed) under the( terms of the)? gnu general public license( gpl)?( version| v)? ?2( 0)?
agpl-3.0       affero       (licensed|released|distributed) under the( terms of the)? gnu affero general public license( agpl)?( version| v)? ?3( 0)?
lgpl           lesser       (licensed|released|distributed) under the( terms of the)? gnu lesser general public license
lgpl           redistribute you can redistribute it and or modify it under the terms of the gnu (lesser|library) general public license
agpl           redistribute you can redistribute it and or modify it under the terms of the gnu affero general public license
mpl            mozilla      this source code form is subject to the terms of the mozilla public license( v \d \d)?
mpl            mozilla      if a copy of the mpl was not distributed with this file you can obtain one at (https? )?mozilla org mpl \d \d
epl            eclipse      this program and the accompanying materials are made available under the terms of the eclipse public license( v \d \d)?
cddl           distribution the contents of this file are subject to the terms of the common development and distribution license
unlicense      unencumbered this is free and unencumbered software released into the public domain
cc0            waived       to the extent possible under law .{1,80} has waived all copyright and related or neighboring rights
zlib           altered      altered source versions must be plainly marked as such and must not be misrepresented as being the original software
boost          boost        distributed under the boost software license( version \d \d)?
boost          boost        (https? )?www boost org license \d \d txt
wtfpl          fuck         you just do what the fuck you want to
artistic       artistic     you may distribute (this|the) (package|program) under the( terms of the)? artistic license
ofl            font         this font software is licensed under the sil open font license( version \d \d)?
python         psf          licensed to psf under a contributor agreement
postgresql     permission   permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement
hpnd           permission   permission to use copy modify and distribute this software and its documentation for any purpose( and)? without fee is hereby granted provided
cc-by          creative     (licensed|released|available) under (a|the) creative commons attribution( \d \d)?( international| unported| generic)? license
cc-by-sa       creative     (licensed|released|available) under (a|the) creative commons attribution share ?alike( \d \d)?( international| unported| generic)? license
cc-by-nc       creative     (licensed|released|available) under (a|the) creative commons attribution non ?commercial( \d \d)?( international| unported| generic)? license
cc-by-nd       creative     (licensed|released|available) under (a|the) creative commons attribution no ?deriv(ative)?s?( \d \d)?( international| unported| generic)? license
cc-by-nc-sa    creative     (licensed|released|available) under (a|the) creative commons attribution non ?commercial share ?alike( \d \d)?( international| unported| generic)? license
cc-by-nc-nd    creative     (licensed|released|available) under (a|the) creative commons attribution non ?commercial no ?deriv(ative)?s?( \d \d)?( international| unported| generic)? license
cc0            creativecommons (https? )?(www )?creativecommons org publicdomain zero \d \d
cc-by          creativecommons (https? )?(www )?creativecommons org licenses by \d \d
cc-by-sa       creativecommons (https? )?(www )?creativecommons org licenses by sa \d \d
cc-by-nc       creativecommons (https? )?(www )?creativecommons org licenses by nc \d \d
cc-by-nd       creativecommons (https? )?(www )?creativecommons org licenses by nd \d \d
cc-by-nc-sa    creativecommons (https? )?(www )?creativecommons org licenses by nc sa \d \d
cc-by-nc-nd    creativecommons (https? )?(www )?creativecommons org licenses by nc nd \d \d
mit            opensource   (https? )?(www )?opensource org licenses mit( license)?( php)?
bsd            opensource   (https? )?(www )?opensource org licenses bsd( \d clause| license)?( php)?
isc            opensource   (https? )?(www )?opensource org licenses isc( license)?( txt)?
gpl            gnu          (https? )?(www )?gnu org licenses (old licenses )?gpl( \d \d)?( html| txt)?
lgpl           gnu          (https? )?(www )?gnu org licenses (old licenses )?lgpl( \d \d)?( html| txt)?
agpl           gnu          (https? )?(www )?gnu org licenses agpl( \d \d)?( html| txt)?
gfdl           gnu          permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license
llama          llama        llama \d( \d)? is licensed under the llama \d( \d)? community license
openrail       openrail     (https? )?(www )?licenses ai openrail[a-z]*
proprietary    reserved     (copyright .{1,80} )?all rights reserved unauthori[sz]ed (copying|use|reproduction|distribution)
proprietary    proprietary  (this (software|document|file) (is|contains) )?proprietary and confidential
"""

# Names of licenses with a version, clause count or condition.
VERSIONS = r"""
apache-2.0     apache       apache( software)? license( version| v)? ?2( 0)?
apache-2.0     apache       apache 2( 0)?( license)?
apache-1.1     apache       apache( software)? license( version| v)? ?1 1
gpl-3.0        general      (gnu )?general public license( gpl)?( version| v)? ?3( 0)?
gpl-2.0        general      (gnu )?general public license( gpl)?( version| v)? ?2( 0)?
gpl-3.0        gpl          (gnu )?gpl( version)? ?v?3( 0)?( only| or later)?
gpl-2.0        gpl          (gnu )?gpl( version)? ?v?2( 0)?( only| or later)?
gpl-3.0        gplv3        gplv3( only| or later)?
gpl-2.0        gplv2        gplv2( only| or later)?
lgpl-3.0       lesser       (gnu )?lesser general public license( lgpl)?( version| v)? ?3( 0)?
lgpl-2.1       lesser       (gnu )?lesser general public license( lgpl)?( version| v)? ?2 1
lgpl-2.0       library      (gnu )?library general public license( lgpl)?( version| v)? ?2( 0)?
lgpl-3.0       lgpl         (gnu )?lgpl( version)? ?v?3( 0)?( only| or later)?
lgpl-2.1       lgpl         (gnu )?lgpl( version)? ?v?2 1( only| or later)?
lgpl-3.0       lgplv3       lgplv3( only| or later)?
agpl-3.0       affero       (gnu )?affero general public license( agpl)?( version| v)? ?3( 0)?
agpl-3.0       agpl         (gnu )?agpl( version)? ?v?3( 0)?( only| or later)?
agpl-3.0       agplv3       agplv3( only| or later)?
gfdl-1.3       documentation (gnu )?free documentation license( version| v)? ?1 3
gfdl-1.2       documentation (gnu )?free documentation license( version| v)? ?1 2
mpl-2.0        mozilla      mozilla public license( version| v)? ?2( 0)?
mpl-1.1        mozilla      mozilla public license( version| v)? ?1 1
mpl-2.0        mpl          mpl( version| v)? ?2( 0)?
epl-2.0        eclipse      eclipse public license( version| v)? ?2( 0)?
epl-1.0        eclipse      eclipse public license( version| v)? ?1( 0)?
epl-2.0        epl          epl( version| v)? ?2( 0)?
eupl-1.2       european     european union public licen[cs]e( version| v)? ?1 2
eupl-1.2       eupl         eupl( version| v)? ?1 2
cddl-1.1       distribution common development and distribution license( version| v)? ?1 1
cddl-1.0       distribution common development and distribution license( version| v)? ?1( 0)?
cpl-1.0        common       common public license( version| v)? ?1( 0)?
bsd-2-clause   bsd          (simplified|freebsd) bsd license
bsd-2-clause   bsd          (bsd 2 clause|2 clause bsd|two clause bsd)( license)?
bsd-3-clause   bsd          (new|modified|revised) bsd license
bsd-3-clause   bsd          (bsd 3 clause|3 clause bsd|three clause bsd)( license)?
bsd-4-clause   bsd          (bsd 4 clause|4 clause bsd|four clause bsd|original bsd)( license)?
0bsd           bsd          (zero clause bsd|bsd zero clause|0 clause bsd)( license)?
0bsd           0bsd         0bsd( license)?
artistic-2.0   artistic     artistic license( version| v)? ?2( 0)?
artistic-1.0   artistic     artistic license( version| v)? ?1( 0)?
boost-1.0      boost        boost software license( version| v)? ?1( 0)?
ofl-1.1        font         (sil )?open font license( version| v)? ?1 1
ofl-1.1        ofl          ofl( version| v)? ?1 1
afl-3.0        academic     academic free license( version| v)? ?3( 0)?
osl-3.0        open         open software license( version| v)? ?3( 0)?
cecill-2.1     cecill       cecill( version| v)? ?2 1
cecill-b       cecill       cecill b( license)?
cecill-c       cecill       cecill c( license)?
upl-1.0        universal    universal permissive license( version| v)? ?1( 0)?
odbl-1.0       odbl         odbl( version| v)? ?1( 0)?
odbl-1.0       database     open (data commons open )?database license( version| v)? ?1( 0)?
odc-by-1.0     commons      open data commons attribution license( version| v)? ?1( 0)?
busl-1.1       business     business source license( version| v)? ?1 1
sspl-1.0       side         server side public license( version| v)? ?1( 0)?
elastic-2.0    elastic      elastic license( version| v)? ?2( 0)?
cc0-1.0        cc0          cc0( license)?( version| v)? ?1( 0)?
cc-by-nc-sa    cc           cc by nc sa( \d \d)?
cc-by-nc-nd    cc           cc by nc nd( \d \d)?
cc-by-nc       cc           cc by nc( \d \d)?
cc-by-sa       cc           cc by sa( \d \d)?
cc-by-nd       cc           cc by nd( \d \d)?
cc-by          cc           cc by( \d \d)?
cc-by-nc-sa    creative     creative commons attribution non ?commercial share ?alike( \d \d)?
cc-by-nc-nd    creative     creative commons attribution non ?commercial no ?deriv(ative)?s?( \d \d)?
cc-by-nc       creative     creative commons attribution non ?commercial( \d \d)?
cc-by-sa       creative     creative commons attribution share ?alike( \d \d)?
cc-by-nd       creative     creative commons attribution no ?deriv(ative)?s?( \d \d)?
cc-by          creative     creative commons attribution( \d \d)?
"""

# Bare names.
NAMES = r"""
mit            mit          (the )?(x11 |expat )?mit licen[cs]e
mit            expat        expat licen[cs]e
x11            x11          x11 licen[cs]e
apache         apache       (the )?apache( software)? licen[cs]e
gpl            general      (gnu )?general public licen[cs]e
gpl            gpl          (gnu )?gpl licen[cs]e
lgpl           lesser       (gnu )?lesser general public licen[cs]e
lgpl           lgpl         (gnu )?lgpl licen[cs]e
agpl           affero       (gnu )?affero general public licen[cs]e
agpl           agpl         (gnu )?agpl licen[cs]e
gfdl           documentation (gnu )?free documentation licen[cs]e
bsd            bsd          (free|open|net)?bsd( style)? licen[cs]e
isc            isc          isc licen[cs]e
mpl            mozilla      mozilla public licen[cs]e
epl            eclipse      eclipse public licen[cs]e
edl            eclipse      eclipse distribution licen[cs]e
eupl           european     european union public licen[cs]e
cddl           cddl         cddl licen[cs]e
cpl            common       common public licen[cs]e
ibm-pl         ibm          ibm public licen[cs]e
artistic       artistic     artistic licen[cs]e
perl           perl         same terms as perl( itself)?
python         python       python software foundation licen[cs]e
ruby           ruby         ruby licen[cs]e
php            php          php licen[cs]e
zend           zend         zend (engine )?licen[cs]e
zlib           zlib         zlib( libpng)? licen[cs]e
libpng         libpng       libpng licen[cs]e
openssl        openssl      openssl licen[cs]e
curl           curl         curl licen[cs]e
postgresql     postgresql   postgresql licen[cs]e
boost          boost        boost software licen[cs]e
ncsa           ncsa         (university of illinois )?ncsa( open source)? licen[cs]e
ofl            font         (sil )?open font licen[cs]e
bitstream-vera vera         bitstream vera( fonts?)? licen[cs]e
ubuntu-font    ubuntu       ubuntu font licen[cs]e
lppl           latex        latex project public licen[cs]e
qpl            qt           (qt|q) public licen[cs]e
sleepycat      sleepycat    sleepycat licen[cs]e
intel          intel        intel open source licen[cs]e
ms-pl          microsoft    microsoft public licen[cs]e
ms-rl          microsoft    microsoft reciprocal licen[cs]e
apsl           apple        apple public source licen[cs]e
nasa           nasa         nasa open source agreement
w3c            w3c          w3c( software)?( notice and)? licen[cs]e
unicode        unicode      unicode licen[cs]e( agreement)?
json           evil         the software shall be used for good not evil
beerware       beer         beer ?ware licen[cs]e
wtfpl          wtfpl        wtfpl
unlicense      unlicense    (the )?unlicense
cc0            cc0          cc0( licen[cs]e)?
public-domain  domain       (released|dedicated|placed) (in|to|into) the public domain
creative-commons creative   creative commons( \w+){0,3} licen[cs]e
mulan          mulan        mulan( permissive software| psl)? licen[cs]e
cecill         cecill       cecill( free software)? licen[cs]e
odbl           database     open database licen[cs]e
cdla           community    community data licen[cs]e agreement
ogl            government   open government licen[cs]e
openrail       rail         (bigscience |creativeml )?open ?rail( m| [a-z]+)? licen[cs]e
llama          llama        llama( \d)*( community)? licen[cs]e( agreement)?
gemma          gemma        gemma terms of use
busl           business     business source licen[cs]e
commons-clause clause       commons clause( licen[cs]e)?
sspl           side         server side public licen[cs]e
elastic        elastic      elastic licen[cs]e
polyform       polyform     polyform( \w+){0,2} licen[cs]e
proprietary    proprietary  proprietary licen[cs]e
proprietary    eula         end user licen[cs]e agreement eula
proprietary    agreement    end user licen[cs]e agreement
"""


def rules() -> list[tuple[str, str, str, int]]:
    """``(label, keyword, pattern, rank)`` of every signature; rank 0 overrules 1 and 2.

    Every versioned label also gets a rule for its SPDX tag, whose words are the label's.
    """
    tiers = [[line.split(None, 2) for line in table.strip().splitlines()] for table in (NOTICES, VERSIONS, NAMES)]
    labels = dict.fromkeys(label for tier in tiers for label, _, _ in tier)
    tags = [(label, "spdx", "spdx license identifier " + label.replace("-", " ").replace(".", " ")
             + ("( only| or later)?" if "gpl" in label else "")) for label in sorted(labels, key=lambda x: (-len(x), x))]
    return [(label, keyword, pattern, rank) for rank, tier in enumerate([tags + tiers[0], *tiers[1:]])
            for label, keyword, pattern in tier]
