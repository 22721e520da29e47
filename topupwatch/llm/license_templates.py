"""Templates for common license texts and notices, in SPDX template markup."""

from __future__ import annotations

from typing import NamedTuple

# Confidence that a matching text is under the license, by match type.
MENTION, NOTICE, FULL_TEXT = 0.5, 0.8, 1.0


class LicenseTemplate(NamedTuple):
    """A template that assigns a license ``label`` to matching text.

    In ``markup``, ``<<beginOptional>>`` and ``<<endOptional>>`` delimit optional sections, which
    may be nested. ``<<var;name="...";match="a|b c">>`` matches one of the listed alternatives. With
    any other ``match`` value, or none, it is a wildcard that matches a few words.
    """

    name: str
    label: str
    strength: float
    markup: str


def _optional(markup: str) -> str:
    return f"<<beginOptional>> {markup} <<endOptional>>"


def _one_of(*alternatives: str) -> str:
    return f'<<var;name="wording";match="{"|".join(alternatives)}">>'


_HOLDER_PLACEHOLDER = '<<var;name="holder";match=".+">>'
_LICENSE_WORDS = ("license", "licence")
_LICENSE = _one_of(*_LICENSE_WORDS)
_SOFTWARE = _one_of("software", "materials", "work")
_LICENSED_UNDER = (
    f"{_one_of('licensed', 'released', 'distributed', 'available', 'published', 'modify it')} "
    f"under {_optional('the terms of')} {_optional(_one_of('the', 'a', 'an'))}"
)

_MIT = f"""
Permission is hereby granted, free of charge, to any person obtaining a copy of this {_SOFTWARE}
{_optional(f'and associated documentation files (the "{_SOFTWARE}")')}, to deal in the {_SOFTWARE}
without restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the {_SOFTWARE}, and to permit persons to whom the
{_SOFTWARE} is furnished to do so, subject to the following conditions: The above copyright notice
and this permission notice {_optional("(including the next paragraph)")} shall be included in all
copies or substantial portions of the {_SOFTWARE}.
"""
_ISC = f"""
Permission to use, copy, modify, and {_optional("/or")} distribute this software for any purpose
with or without fee is hereby granted, provided that the above copyright notice and this permission
notice appear in all copies.
"""
_BSD_CONDITIONS = f"""
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: {_optional("1.")} Redistributions of source code
must retain the above copyright notice, this list of conditions and the following disclaimer.
{_optional("2.")} Redistributions in binary form must reproduce the above copyright notice, this
list of conditions and the following disclaimer in the documentation and/or other materials
provided with the distribution.
"""
_BSD_ENDORSEMENT = f"""
{_optional("3.")} Neither the name of {_HOLDER_PLACEHOLDER} nor the names of {_optional("its")} contributors may
be used to endorse or promote products derived from this software without specific prior written
permission.
"""
_BSD_DISCLAIMER = f'This software is provided by {_HOLDER_PLACEHOLDER} "as is"'
_UNLICENSE = "This is free and unencumbered software released into the public domain."

# GNU licenses as (family, title, versions), with versions as written in license notices.
_GNU_FAMILIES = (
    ("gpl", "General", ("2", "3")),
    ("lgpl", "Lesser General", ("2.1", "3")),
    ("agpl", "Affero General", ("3",)),
)
# Restricted Creative Commons variants, and the accepted spellings of each license element.
_CC_RESTRICTED_VARIANTS = ("sa", "nc", "nd", "nc-sa", "nc-nd")
_CC_ELEMENTS = {
    "nc": ("NC", "NonCommercial", "Non Commercial"),
    "nd": ("ND", "NoDerivatives", "NoDerivs", "No Derivatives"),
    "sa": ("SA", "ShareAlike", "Share Alike"),
}
_CC_ATTRIBUTION = f"{_one_of('CC', 'Creative Commons')} {_one_of('BY', 'Attribution')}"
_CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")
# Labels that are also SPDX short identifiers, as used in source file headers.
_SPDX_IDENTIFIERS = (
    "agpl-3.0 apache-2.0 bsd-2-clause bsd-3-clause cc0-1.0 gpl-2.0 gpl-3.0 isc lgpl-2.1 lgpl-3.0 "
    "mit mpl-2.0 unlicense"
).split()


def _build_notice_template(label: str, markup: str) -> LicenseTemplate:
    return LicenseTemplate(f"{label} notice", label, NOTICE, markup)


def _build_gnu_template(family: str, title: str, version: str) -> LicenseTemplate:
    publisher = _optional("as published by the Free Software Foundation")
    version_markup = _one_of(f"version {version}", f"v{version}")
    markup = f"{_LICENSED_UNDER} GNU {title} Public {_LICENSE} {publisher} {_optional('either')} {version_markup}"
    return _build_notice_template(f"{family}-{float(version)}", markup)


def _build_cc_template(variant: str) -> LicenseTemplate:
    variant_markup = " ".join(
        _one_of(*_CC_ELEMENTS[element]) for element in variant.split("-")
    )
    return _build_notice_template(
        f"cc-by-{variant}", f"{_LICENSED_UNDER} {_CC_ATTRIBUTION} {variant_markup}"
    )


def _build_spdx_template(label: str) -> LicenseTemplate:
    return LicenseTemplate(
        f"{label} identifier", label, NOTICE, f"SPDX-License-Identifier: {label}"
    )


# Templates that match the most common licenses by name alone.
NAME_TEMPLATES = (
    LicenseTemplate("gpl name", "gpl", MENTION, "GNU General Public License"),
    LicenseTemplate("apache name", "apache", MENTION, "Apache License"),
    LicenseTemplate("cc-by name", "cc-by", MENTION, "CC BY"),
    LicenseTemplate("mit name", "mit", MENTION, "MIT License"),
)

TEMPLATES = (
    *NAME_TEMPLATES,
    _build_notice_template("mit", f"{_LICENSED_UNDER} MIT {_LICENSE}"),
    _build_notice_template(
        "apache-2.0",
        f"{_LICENSED_UNDER} Apache {_optional(_LICENSE)} {_optional('Version')} 2.0",
    ),
    _build_notice_template(
        "mpl-2.0",
        f"Mozilla Public {_LICENSE} {_optional(_one_of('v.', 'Version'))} 2.0",
    ),
    _build_notice_template(
        "cc0-1.0",
        f"{_LICENSED_UNDER} {_optional('Creative Commons')} CC0 {_optional('1.0')}",
    ),
    _build_notice_template(
        "all-rights-reserved",
        f"{_optional(f'Copyright {_HOLDER_PLACEHOLDER}')} All rights reserved",
    ),
    *(
        _build_gnu_template(family, title, v)
        for family, title, versions in _GNU_FAMILIES
        for v in versions
    ),
    # The token after "Attribution" distinguishes plain CC BY from its restricted variants.
    _build_notice_template(
        "cc-by",
        f"{_LICENSED_UNDER} {_CC_ATTRIBUTION} {_one_of(*_CC_VERSIONS, *_LICENSE_WORDS)}",
    ),
    *(_build_cc_template(variant) for variant in _CC_RESTRICTED_VARIANTS),
    *(_build_spdx_template(label) for label in _SPDX_IDENTIFIERS),
    LicenseTemplate("mit text", "mit", FULL_TEXT, _MIT),
    LicenseTemplate("isc text", "isc", FULL_TEXT, _ISC),
    LicenseTemplate("unlicense text", "unlicense", FULL_TEXT, _UNLICENSE),
    LicenseTemplate(
        "bsd-2-clause text",
        "bsd-2-clause",
        FULL_TEXT,
        _BSD_CONDITIONS + _BSD_DISCLAIMER,
    ),
    LicenseTemplate(
        "bsd-3-clause text",
        "bsd-3-clause",
        FULL_TEXT,
        _BSD_CONDITIONS + _BSD_ENDORSEMENT + _BSD_DISCLAIMER,
    ),
)
