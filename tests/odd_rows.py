"""Test records covering a range of data quality issues. All data, including the corrupted text, is synthetic."""

from __future__ import annotations

from datetime import datetime
from random import Random

NBSP = "\N{NO-BREAK SPACE}"
WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
OUTCOME_HEADER = "AnimalID,Name,DateTime,OutcomeType,OutcomeSubtype,AnimalType,SexuponOutcome,AgeuponOutcome,Breed,Color"
INTAKE_HEADER = "animal_id,datetime,intake_type,intake_condition,sex_upon_intake,age_upon_intake,breed,color"

_COLUMN_VALUES = {
    "animal_id": [
        None,
        "",
        " ",
        "x1",
        " X1",
        f"X2{NBSP}",
        *(f"X{number}" for number in range(40)),
    ],
    "animal_name": [None, "", WIDE_SPACE, "NA", "Bo"],
    "datetime": [
        None,
        "junk",
        "2023-02-30",
        "2023-03-12",
        "2023-03-12 02:30:00",
        "2023-03-13T02:30:00.000",
        "2023-03-13 02:30:00.000001",
        "03/19/2023 02:30:00 AM",
        "11/05/2023 12:00:00 PM",
        "\t2024-06-01 00:00:00 ",
    ],
    "outcome_type": [
        None,
        "adoption",
        "Adoption",
        "Died",
        "Euthanasia",
        "Return_to_owner",
        "Transfer",
    ],
    "outcome_subtype": [None, "", "Foster"],
    "animal_type": [None, "", "cat", " Dog", "Cat", "Cat", "Dog", "Dog"],
    "intake_type": [
        None,
        "",
        " Stray ",
        "Égaré",
        "\N{PAW PRINTS}",
        "\N{FULLWIDTH LATIN CAPITAL LETTER S}",
    ],
    "intake_condition": [None, NBSP, "Healthy", 'said "fine"'],
    "sex_upon_intake": [None, "", "FEMALE spayed neutered", "maleficent", "Intact"],
    "age_upon_intake": [
        None,
        "0 days",
        "007 WEEKS",
        f"2{NBSP} years\n",
        "180 days",
        "2years",
        "1.5 years",
    ],
    "breed": [
        None,
        "",
        "Mix",
        " Mix/Pug",
        "/Pug",
        "Other",
        "Pug Mix Mix",
        f"Pug{NBSP}mIx /X",
        "Mixer",
        "Pug\nDog Mix",
    ],
    "color": [
        None,
        " ",
        "/White",
        "Black /White",
        "back\\slash",
        "\N{PAW PRINTS}",
        "\N{FULLWIDTH TILDE}",
    ],
    "received_at": [datetime(2023, 12, 31, 23, 59, 59), datetime(2024, 1, 1)],
}

_DATA_FILE_ROWS = [
    (
        "no_intakes",
        "outcomes.csv",
        1,
        f"{OUTCOME_HEADER}\nX1,Bo,2024-01-02,Died,,Cat,,,,\n",
    ),
    ("no_intakes", "Intakes.CSV", 1, f"{INTAKE_HEADER}\nX1,2024-01-01,,,,,,\n"),
    ("empty", "outcomes.csv", 1, ""),
    ("empty", "intakes.csv", 1, BYTE_ORDER_MARK),
    (
        "newest_is_broken",
        "outcomes.csv",
        1,
        f"{OUTCOME_HEADER}\nX1,Bo,2024-01-02,Died,,Cat,,,,\n",
    ),
    ("newest_is_broken", "intakes.csv", 1, f"{INTAKE_HEADER}\nX1,2024-01-01,,,,,,\n"),
    ("newest_is_broken", "intakes-v2.csv", 2, "animal_id,breed\nX1,Pug\n"),
    (
        "awkward",
        "outcomes.csv",
        1,
        f'{BYTE_ORDER_MARK}\r\n"AnimalID",DateTime,OutcomeType,AnimalType,Name,Name\r\n'
        'X1,2024-01-09,Adoption,Dog,"Bo, ""the\r\nboss""",second\r\n\r\n'
        "X1,2024-01-02,too,many,fields,in,here\r\n"
        ' X1 ,2024-01-01,"NA",None, back\\slash \r\n'
        '""\r\n'
        " \r\n"
        "X2",
    ),
    (
        "awkward",
        "intakes_b.csv",
        3,
        f"{INTAKE_HEADER}\nX1,2024-01-05,loses the tie,,,,,\n",
    ),
    (
        "awkward",
        "intakes_a.csv",
        3,
        " Color*,BREED,Extra,Age upon Intake,sex--upon--intake,Intake Condition,Intake Type,DateTime, ANIMAL - ID* \n"
        'Black,"Pug\n\nMix",x,,,,first,2024-01-01,X1\n'
        'Black,"",x,,,,"ends in a backslash\\",2024-01-01,X1\n',
    ),
]


def _records(id_column: str, count: int) -> list[dict]:
    rng = Random(id_column)
    return [
        {
            id_column: 10**9 + index,
            **{name: rng.choice(values) for name, values in _COLUMN_VALUES.items()},
        }
        for index in range(count)
    ]


ROWS_BY_TABLE = {
    "outcomes": _records("outcome_row", 150),
    "intakes": _records("intake_row", 150),
    "arrivals": 2
    * [*_records("arrival_id", 30), {"arrival_id": -1, "breed": "New", "color": "New"}],
    "data_files": [
        {
            "file_id": 10**9 + index,
            "folder": folder,
            "file_name": name,
            "modified_at": datetime(2025, 1, day),
            "file_text": text,
        }
        for index, (folder, name, day, text) in enumerate(_DATA_FILE_ROWS)
    ],
}
