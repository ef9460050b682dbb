"""Fictional names for synthetic inventors and companies. None is intended to match a real name."""


def _split_names(names: str) -> tuple[str, ...]:
    return tuple(name.strip() for name in names.split(","))


FIRST_NAMES = _split_names("""
    Adrel, Aniva, Barek, Belisa, Calven, Cirea, Dalmo, Devra, Edrin, Elsavi, Farlo, Fenna, Galdor,
    Gisla, Halvik, Hesna, Ilmar, Isvet, Jarvo, Jolene, Kalev, Kirsa, Lorcan, Lumia, Marven, Mirel,
    Nerio, Noveli, Odran, Orsa, Pelto, Prisca, Quillon, Ravik, Rosvel, Sandrin, Selvi, Tavish,
    Tirza, Ulmar, Vesna, Wendel, Yorin, Zelva
""")

LAST_NAMES = _split_names("""
    Aldervane, Ambrusk, Belloway, Brandivor, Caldrith, Corvassen, Dunmarrow, Drelvik, Eskerdal,
    Evenholt, Falkenmoor, Ferrowick, Galdemar, Grisvane, Halloquist, Hestermann, Ilverson,
    Jandervelt, Kestrelin, Korvath, Lindemere, Lorvanni, Marrowby, Meldrane, Norvasky, Okervell,
    Ostrivan, Pellamore, Quarrendon, Ravensko, Rothelm, Selvarro, Stennowick, Talvering, Thornevik,
    Ulvestrand, Varnholt, Wexmoor, Yarrowen, Zelvarin, Zorvane
""")

# First words are unique and no second word is a suffix, so generated names never collide.
COMPANY_BASES = _split_names("""
    Alderon Circuits, Ambrix, Belvane Motors, Brightholm Optics, Calderix, Corvane Devices,
    Dravik Polymers, Dunmere, Elstrand Aerospace, Evorin, Falkrest Instruments, Fernhollow Foods,
    Galvorn Metals, Grendale, Halcyrn Wireless, Ilvane Medical, Jorvath, Kestrane Robotics,
    Lumivar, Lorndale Textiles, Marvex Energy, Mirastel, Norvane Marine, Oskiron Tools,
    Pelloran Chemicals, Quillex, Ravelor Imaging, Selvane Batteries, Stornwick, Talverin Networks,
    Thornix Turbines, Ulvaren, Varnex Sensors, Wexhollow Paper, Xandrel, Yarvik Rail,
    Zelvorn Pharma
""")

COMPANY_SUFFIXES = _split_names("""
    AB, Associates, BV, Company, Dynamics, Engineering, Enterprises, Foundry, Incorporated, KK,
    Labs, Limited, Manufacturing, Partners, PLC, Ventures, Works
""")

COMPANY_PREFIXES = _split_names("Astro, Cryo, Electro, Geo, Helio, Micro, Opti, Terra")
