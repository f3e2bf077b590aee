"""Diagnosis text to category by ordered keyword rules.

A title matches a category when its lower-cased text contains one of the
category's keywords; the first matching category wins.  Each rule set is the
one a model family was trained with, so a model always scores with its own.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A rule is (category, keyword groups); the rule matches when every group has
# at least one keyword contained in the text.  Most rules have one group.
Rule = tuple[str, tuple[tuple[str, ...], ...]]


def _any(category: str, *keywords: str) -> Rule:
    return (category, (tuple(keywords),))


# Keyword rule sets, in priority order, with the fallback for NULL text and for
# text that matches nothing.
RULE_SETS: dict[str, dict] = {
    # Serving path of the prediction service (lower-case categories).
    "serving": {
        "rules": [
            _any("infection", "sepsis", "pneumonia", "cellulitis", "urinary tract infection", "infection"),
            _any("cardiovascular", "heart failure", "atrial fibrillation", "myocardial infarction", "stroke",
                 "cardiac", "hypertension", "vascular", "arrhythmia"),
            _any("respiratory", "respiratory failure", "copd", "asthma", "pulmonary embolism", "respiratory"),
            _any("gastrointestinal", "gastrointestinal bleed", "pancreatitis", "liver failure",
                 "bowel obstruction", "abdominal pain"),
            _any("neurological", "seizure", "altered mental status", "neurological", "brain"),
            _any("renal", "renal failure", "kidney"),
            _any("trauma/injury", "trauma", "fall", "fracture", "injury"),
            _any("cancer", "cancer", "leukemia", "lymphoma", "tumor"),
            _any("metabolic/endocrine", "diabetes", "electrolyte imbalance", "endocrine"),
        ],
        "null": "other",
        "other": "other",
    },
    # First length-of-stay trainer.
    "general": {
        "rules": [
            _any("Infection", "sepsis", "septicemia"),
            _any("Injury", "fracture"),
            ("Cardiovascular", (("failure",), ("heart", "cardiac"))),
            _any("Respiratory", "pneumonia", "copd", "respiratory"),
            _any("Cancer", "cancer", "neoplasm", "carcinoma"),
            _any("Neurological", "stroke", "cerebrovascular"),
            _any("Endocrine", "diabetes"),
            _any("Renal", "kidney", "renal"),
            _any("Gastrointestinal", "gastrointestinal", "intestinal"),
            ("Orthopedic", (("replacement",), ("knee", "hip"))),
        ],
        "null": "Unknown",
        "other": "Other",
    },
    # Generalist, tuned and quantile length-of-stay models.
    "advanced": {
        "rules": [
            _any("Infection", "sepsis", "infection", "pneumonia"),
            _any("Injury", "fracture", "injury", "trauma"),
            _any("Cancer", "cancer", "carcinoma", "leukemia"),
            _any("Cardiovascular", "heart failure", "cardiac", "myocardial"),
            _any("Respiratory", "respiratory", "copd", "asthma"),
        ],
        "null": "Other",
        "other": "Other",
    },
    # Specialist length-of-stay model.
    "specialist": {
        "rules": [
            _any("Infection", "sepsis", "septicemia", "bacteremia", "infection", "pneumonia"),
            _any("Cardiovascular", "failure", "infarction", "atrial fibrillation", "hypertension", "cardiac"),
            _any("Respiratory", "respiratory", "copd", "asthma", "embolism"),
            _any("Injury", "fracture", "dislocation", "injury", "trauma", "hemorrhage"),
            _any("Cancer", "cancer", "carcinoma", "leukemia", "lymphoma", "neoplasm"),
        ],
        "null": "Other",
        "other": "Other",
    },
    # Readmission model.
    "readmission": {
        "rules": [
            _any("Infection", "sepsis", "septicemia", "bacteremia", "infection", "pneumonia"),
            _any("Injury", "fracture", "dislocation", "injury", "trauma"),
            _any("Cancer", "cancer", "carcinoma", "leukemia", "lymphoma", "metastasis"),
            _any("Cardiovascular", "heart failure", "cardiac", "atrial", "myocardial infarction", "coronary"),
            _any("Respiratory", "respiratory", "copd", "asthma", "pulmonary"),
            _any("Renal", "renal", "kidney"),
            _any("Neurological", "stroke", "cerebral", "hemorrhage"),
        ],
        "null": "Other",
        "other": "Other",
    },
}


def categorize(text: Column | str, ruleset: str = "serving") -> Column:
    """Category of a diagnosis text under one rule set, as a native `when` chain."""
    spec = RULE_SETS[ruleset]
    t = F.col(text) if isinstance(text, str) else text
    lowered = F.lower(t)
    out = F.when(t.isNull(), F.lit(spec["null"]))
    for category, groups in spec["rules"]:
        cond = None
        for group in groups:
            g = None
            for kw in group:
                c = lowered.contains(kw)
                g = c if g is None else (g | c)
            cond = g if cond is None else (cond & g)
        out = out.when(cond, F.lit(category))
    return out.otherwise(F.lit(spec["other"]))


def categories(ruleset: str) -> list[str]:
    spec = RULE_SETS[ruleset]
    names = [c for c, _ in spec["rules"]]
    for extra in (spec["other"], spec["null"]):
        if extra not in names:
            names.append(extra)
    return names
