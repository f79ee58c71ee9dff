"""Small story tables built by the tests: a seven-row dirty plan and the plain spec.

The rows are made up for the tests. The plan plants one defect of each kind:
a copied row (rows 0 and 6, so also a repeated key), hours of 999 and 0.1,
a misspelt phase, an empty sprint and an unknown type.
"""

PLAN_HEADER = "Sprint,Sprint_Name,Phase,Story_ID,Story_Name,Type,Description,Tasks,Est_Hours,Resources,Acceptance_Criteria"

GOLDEN_CSV = PLAN_HEADER + """
Sprint 1,Alpha,Foundation,S1-1,Story a,Setup,"one, two",t1 | t2,3.0,r1 | r2,done a
Sprint 1,Alpha,Foundation,S1-2,Story b,Study,text b,t3,999.0,r3,done b
Sprint 1,Alpha,Foundatin,S1-3,Story c,Practice,text c,t4,4.0,r4,done c
Sprint 2,Beta,Foundation,S2-1,Story d,Study,text d,t5,0.1,r5,done d
,Beta,Foundation,S2-2,Story e,Practice,text e,t6,6.0,r6,done e
Sprint 2,Beta,Foundation,S2-3,Story f,Research,text f,t7,2.0,r7,done f
Sprint 1,Alpha,Foundation,S1-1,Story a,Setup,"one, two",t1 | t2,3.0,r1 | r2,done a
"""

# The validator's eight phases and eleven story types.
PHASES = [
    "Foundation", "Core Tools", "Capstone", "Revision", "Advanced Concepts",
    "Software Engineering", "Cloud & Infrastructure", "Interview Prep",
]
TYPES = [
    "Setup", "Study", "Practice", "Design", "Implementation", "Documentation",
    "Interview Prep", "Job Search", "Project", "Study & Practice", "Revision",
]

PLAN_COLUMNS = PLAN_HEADER.split(",")


def plain_spec():
    from tablecheck.spec import ColumnSpec, Rule, TableSpec

    cols = tuple(
        ColumnSpec(c, "double" if c == "Est_Hours" else "string", c == "Story_ID", i) for i, c in enumerate(PLAN_COLUMNS)
    )
    rules = (
        Rule(101, 0, "NULLs", "nulls", divisor=5.0, cap=20.0),
        Rule(102, 1, "Duplicates", "duplicates", divisor=6.67, cap=15.0),
        Rule(103, 2, "Invalid Phase", "one_of", "Phase", allowed=tuple(PHASES), divisor=6.67, cap=15.0),
        Rule(104, 3, "Invalid Hours", "range", "Est_Hours", lo=0.5, hi=100.0, divisor=10.0, cap=10.0),
        Rule(105, 4, "Invalid Type", "one_of", "Type", allowed=tuple(TYPES)),
    )
    return TableSpec(1, cols, rules)
