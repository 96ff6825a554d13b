"""Fixed dimension data of the funding domain.

These values must match the published programme structure exactly, so they are
stated here as plain text, in their natural order. They are small and fixed:
lookups compile to map literals inside generated code, never to joins.
"""

from __future__ import annotations

# Horizon Europe pillar-2 cluster codes (text of a call identifier before the
# year) with their display names.
CLUSTER_NAMES: dict[str, str] = {
    "HORIZON-HLTH": "1. Health",
    "HORIZON-CL2": "2. Culture, Creativity and Inclusive Society",
    "HORIZON-CL3": "3. Civil Security for Society",
    "HORIZON-CL4": "4. Digital, Industry and Space",
    "HORIZON-CL5": "5. Climate, Energy and Mobility",
    "HORIZON-CL6": "6. Food, Bioeconomy, Natural Resources, Agriculture and Environment",
    "HORIZON-MISS": "Missions",
    "HORIZON-ER-JU": "Europe's Rail Joint Undertaking",
    "HORIZON-JU-ER": "Europe's Rail Joint Undertaking",
    "HORIZON-EUROHPC-JU": "European High Performance Computing Joint Undertaking",
    "HORIZON-EUSPA": "European Union Agency for the Space Programme",
    "HORIZON-JTI-CLEANH2": "Clean Hydrogen Joint Technology Initiatives",
    "HORIZON-JU-CBE": "Circular Bio-based Europe Joint Undertaking",
    "HORIZON-JU-Clean-Aviation": "Clean Aviation Joint Undertaking",
    "HORIZON-JU-GH-EDCTP3": "Global Health - European and Developing Countries Clinical Trials Partnership Joint Undertaking",
    "HORIZON-JU-IHI": "Innovative Health Initiative Joint Undertaking",
    "HORIZON-JU-SNS": "Smart Networks and Services Joint Undertaking",
    "HORIZON-KDT-JU": "Key Digital Technologies Joint Undertaking",
    "HORIZON-SESAR": "Single European Sky ATM (Air Traffic Management) Research Joint Undertaking",
    "HORIZON-JU-Chips": "Chips Joint Undertaking",
}

# Parent cluster of each cluster code: joint undertakings and agencies roll up
# to the numbered cluster they belong to; missions stay missions.
CLUSTER_PARENTS: dict[str, str] = {
    "HORIZON-HLTH": "1. Health",
    "HORIZON-CL2": "2. Culture, Creativity and Inclusive Society",
    "HORIZON-CL3": "3. Civil Security for Society",
    "HORIZON-CL4": "4. Digital, Industry and Space",
    "HORIZON-CL5": "5. Climate, Energy and Mobility",
    "HORIZON-CL6": "6. Food, Bioeconomy, Natural Resources, Agriculture and Environment",
    "HORIZON-MISS": "Missions",
    "HORIZON-ER-JU": "5. Climate, Energy and Mobility",
    "HORIZON-JU-ER": "5. Climate, Energy and Mobility",
    "HORIZON-EUROHPC-JU": "4. Digital, Industry and Space",
    "HORIZON-EUSPA": "4. Digital, Industry and Space",
    "HORIZON-JTI-CLEANH2": "5. Climate, Energy and Mobility",
    "HORIZON-JU-CBE": "6. Food, Bioeconomy, Natural Resources, Agriculture and Environment",
    "HORIZON-JU-Clean-Aviation": "5. Climate, Energy and Mobility",
    "HORIZON-JU-GH-EDCTP3": "1. Health",
    "HORIZON-JU-IHI": "1. Health",
    "HORIZON-JU-SNS": "4. Digital, Industry and Space",
    "HORIZON-KDT-JU": "4. Digital, Industry and Space",
    "HORIZON-SESAR": "5. Climate, Energy and Mobility",
    "HORIZON-JU-Chips": "4. Digital, Industry and Space",
}

# Calendar bar colour of each cluster display name.
CLUSTER_COLOURS: dict[str, str] = {
    "1. Health": "#ADD8E6",
    "Global Health - European and Developing Countries Clinical Trials Partnership Joint Undertaking": "#87CEFA",
    "Innovative Health Initiative Joint Undertaking": "#87CEEB",
    "2. Culture, Creativity and Inclusive Society": "#F4A460",
    "3. Civil Security for Society": "#F08080",
    "4. Digital, Industry and Space": "#F6851F",
    "European High Performance Computing Joint Undertaking": "#FAA41A",
    "European Union Agency for the Space Programme": "#F8BF1C",
    "Smart Networks and Services Joint Undertaking": "#DFC423",
    "Key Digital Technologies Joint Undertaking": "#F7E542",
    "Chips Joint Undertaking": "#F9EC00",
    "5. Climate, Energy and Mobility": "#D8BFD8",
    "Clean Hydrogen Joint Technology Initiatives": "#C591C1",
    "Clean Aviation Joint Undertaking": "#B972AF",
    "Europe's Rail Joint Undertaking": "#A081B5",
    "Single European Sky ATM (Air Traffic Management) Research Joint Undertaking": "#C94E9C",
    "6. Food, Bioeconomy, Natural Resources, Agriculture and Environment": "#9ACD32",
    "Circular Bio-based Europe Joint Undertaking": "#7FFF00",
    "Missions": "#FFC0CB",
}

# Colour of a bar whose cluster has no entry above.
DEFAULT_COLOUR = "skyblue"

# Named country selections a user may pass instead of codes.
COUNTRY_SETS: dict[str, list[str]] = {
    "pacific": ["FJ", "FM", "KI", "MH", "NR", "PG", "PW", "SB", "TO", "TV", "VU", "WS"],
    "eu_members": ["AT", "BE", "BG", "CY", "CZ", "DE", "DK", "EE", "ES", "FI", "FR", "GR", "HR", "HU",
                   "IE", "IT", "LT", "LU", "LV", "MT", "NL", "PL", "PT", "RO", "SE", "SI", "SK"],
    "associated_countries": ["AL", "AM", "BA", "FO", "GE", "IL", "IS", "MD", "ME", "MK", "NO", "NZ",
                             "RS", "TN", "TR", "UA", "UK", "XK"],
    "nordics": ["DK", "FI", "IS", "NO", "SE"],
}

# Selection used when the user names no country.
DEFAULT_SELECTORS = ["NZ"]

# The extracts write the United Kingdom as UK; the ISO code is GB.
EXTRACT_UK = "UK"
ISO_UK = "GB"

# Programme registry: extract label, source-order rank, report label and the
# archive file name the programme's extract is published under.
PROGRAMMES: list[tuple[str, int, str, str]] = [
    ("FP7", 1, "FP7", "cordis-fp7projects-xlsx.zip"),
    ("H2020", 2, "H2020", "cordis-h2020projects-xlsx.zip"),
    ("HORIZON", 3, "HEU", "cordis-HORIZONprojects-xlsx.zip"),
]

PROGRAMME_NAMES = [p[0] for p in PROGRAMMES]
PROGRAMME_RANK = {p[0]: p[1] for p in PROGRAMMES}

# Archive name suffix that identifies a programme's extract download.
ARCHIVE_PROGRAMMES: dict[str, str] = {
    "fp7projects-xlsx.zip": "FP7",
    "h2020projects-xlsx.zip": "H2020",
    "HORIZONprojects-xlsx.zip": "HORIZON",
}

# Link bases for spreadsheet hyperlinks.
TOPIC_URL = "https://ec.europa.eu/info/funding-tenders/opportunities/portal/screen/opportunities/topic-details/"
ORG_URL = "https://ec.europa.eu/info/funding-tenders/opportunities/portal/screen/how-to-participate/org-details/"
PROJECT_URL = "https://cordis.europa.eu/project/id/"

# Division abbreviation pattern of Horizon Europe pillar 2 (unanchored regex).
PILLAR_PATTERN = "HORIZON.2"
