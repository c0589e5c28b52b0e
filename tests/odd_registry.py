"""Generate a synthetic registry covering the edge cases that the input formats allow.

Values are sampled from small pools, so key collisions, conflicting records, dangling references and
cycles are far more common than in real data. Some export files are deliberately truncated.
"""

import random
from datetime import timedelta

from tests.support import (
    START_TIME,
    serialize_records,
    declaration,
    make_export_file,
    function,
    make_reexport,
    make_request,
    make_slice_declaration,
    make_tuple_declaration,
)

CRATES = ["std", "core", "a", "_b", "ｚ", "𝒵 +%"]
MODULES = [None, "", "m", "m::n", "io_prelude", "Prelude"]
SYMBOLS = ["Result", "Error", "error", "T", 'Q"\\', "ｱ", "𝒜", ""]
PRIMITIVES = ["u8", "str", "bool", "!", "{BareFn}", "*u8", "????::***x***::***x***"]
UNDECLARED_TYPES = {"a::Lost", "a::Hidden", "a::InTuple"}
COMMON_TYPES = ["core::m::Result", "u8", "[u8]", "str", "a::Hidden", "a::InTuple"]
FUNCTION_NAMES = [
    "get",
    "get<T>",
    "get_a",
    "get_ab",
    "get_b",
    "new",
    "_",
    "𝒢et",
    "ｇet",
]
VERSIONS = ["1.2.0", "1.10.0", "01.2.0", "future...", "", "1.2.0\n", "1234567890.0.0"]
SINCE_VERSIONS = [None] * 8 + ["1.2.3", "future", "", "1.2", "1.2.3\n", "Future"]
KINDS = ["struct", "enum", "trait", "mod", "mod", "mod", "fn"]


def generate_edge_case_tables(seed):
    """Return generated rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    generator = _RegistryGenerator(rng)
    tables = {
        "fn_decl": [row for crate in CRATES for row in generator.functions(crate, 60)],
        "type_decl": [row for crate in CRATES[:-1] for row in generator.types(crate)],
        "import_map": [row for crate in CRATES for row in generator.reexports(crate)],
        "search_requests": generator.requests(),
        **generator.facts(),
    }
    tables["export_files"] = generator.files(tables["fn_decl"])
    for name, rows in tables.items():
        if name not in ("fn_facts", "impl_facts"):
            rows += rng.choices(rows, k=len(rows) // 5)
        rng.shuffle(rows)
    return tables


class _RegistryGenerator:
    def __init__(self, rng):
        self.draw, self.pick = rng, rng.choice
        paths = {self.path(self.pick(SYMBOLS)) for _ in range(24)}
        self.paths = sorted(paths | {"core::m::Result", "std::Error"}) + PRIMITIVES
        self.declarations = [
            *map(declaration, self.paths),
            make_tuple_declaration(),
            make_slice_declaration("u8"),
        ]
        self.declarations += [
            make_slice_declaration("a::Hidden"),
            make_tuple_declaration("a::Hidden", "a::InTuple"),
        ]
        for _ in range(16):
            items = rng.choices([*self.declarations, "a::Hidden"], k=rng.randint(1, 3))
            self.declarations.append(
                self.pick(
                    [
                        make_slice_declaration(items[0]),
                        make_tuple_declaration(*items, items[0]),
                    ]
                )
            )
        self.keys = sorted(
            {row["lookup_key"] for row in self.declarations} | UNDECLARED_TYPES
        )
        self.slot_keys = self.keys + COMMON_TYPES * 6

    def path(self, symbol=None):
        parts = (self.pick(CRATES), self.pick(MODULES[:4]), symbol)
        return "::".join(part for part in parts if part is not None)

    def maybe(self, values, probability=0.5):
        return self.pick(values) if self.draw.random() < probability else None

    def functions(self, crate, count):
        rows = []
        for _ in range(count):
            new_row = function(
                self.maybe(self.keys, 0.9),
                self.pick(FUNCTION_NAMES),
                self.draw.choices(self.slot_keys, k=self.pick([0, 1, 1, 2, 4])),
                self.maybe(self.slot_keys, 0.85),
                generics=self.pick([None, None, [], ["T"], ["T", "A"]]),
                since=self.maybe(VERSIONS, 0.3),
                crate=crate,
            )
            changed_fields = self.draw.sample(
                sorted(new_row), self.pick([1, 2, 2, len(new_row), len(new_row)])
            )
            rows.append(
                {
                    **self.pick(rows or [new_row]),
                    **{name: new_row[name] for name in changed_fields},
                }
            )
        return rows

    def types(self, crate):
        rows = {}
        common = [row for row in self.declarations if row["lookup_key"] in COMMON_TYPES]
        for row in self.draw.sample(self.declarations, 22) + common:
            decl = {**row["decl"], "deprecated": self.maybe(VERSIONS, 0.1)}
            if self.draw.random() < 0.2:
                decl.update(alias="Self", slice_member=None, tuple_members=None)
            elif self.draw.random() < 0.1:
                decl = self.pick(self.declarations)["decl"]
            rows[row["lookup_key"]] = {**row, "src_crate": crate, "decl": decl}
        return list(rows.values())

    def reexports(self, crate):
        sources = self.draw.sample(self.keys, 6)
        return [
            make_reexport(crate, source, self.pick(self.keys)) for source in sources
        ]

    def files(self, stored_functions):
        rows = []
        for file_id in range(70):
            crate = self.pick([*CRATES[:4], "fresh"])
            crate_functions = [
                row
                for row in stored_functions[::4]
                if row["src_crate"] == crate and self.maybe([1], 0.7)
            ]
            datasets = {
                "fn_decl": [
                    {**row, "deprecated": self.maybe(VERSIONS)}
                    for row in crate_functions
                ]
                + self.functions(crate, 5),
                "type_decl": self.types(crate),
                "import_map": self.reexports(crate),
            }
            name = self.pick(sorted(datasets))
            body = serialize_records(
                datasets[name], indent=self.maybe([2]), ensure_ascii=file_id % 2
            )
            body = self.pick([body] * 10 + [body[:-1], body[:90], "[]", "", None])
            path = f"{self.pick(['exp/', 'exp/retry/', ''])}{crate}/{name}.json"
            path = self.pick(
                [path] * 12 + [f"{path}.bak", path.upper(), f"{name}.json"]
            )
            rows.append(
                make_export_file(file_id, path, body, day=self.draw.randrange(4))
            )
        return rows

    def requests(self):
        phrases = [row["decl"]["symbol"] for row in self.declarations]
        phrases += ["Result", "u8", "Hidden", "InTuple"] * 9
        phrases += [
            " result ",
            "Reslt",
            "Errors",
            "𝒜b",
            "ｲ",
            " ",
            "x" * 300,
            "u9",
            "\tu8",
        ]
        categories = ("arg_cat1", "arg_cat2", "ret_cat1", "ret_cat2")
        return [
            make_request(
                request_id,
                self.maybe(phrases),
                self.maybe(phrases),
                asked_at=START_TIME + timedelta(hours=self.draw.randrange(72)),
                crate=self.maybe([*CRATES, "nowhere"], 0.7),
                **{
                    name: self.maybe(["slice", "tuple", "Slice", "nominal"])
                    for name in categories
                },
            )
            for request_id in range(200)
        ]

    def facts(self):
        pick = self.pick
        maybe = self.maybe
        randrange = self.draw.randrange
        ref_ids, impl_ids = range(44), range(24)
        shapes = ["named"] * 4 + ["self", "ptr", "slice", "tuple", "tuple"]

        def make_table(columns, rows):
            return [dict(zip(columns.split(), row)) for row in rows]

        def sample_positions(*counts):
            return self.draw.sample(range(5), pick(counts))

        def make_fn_fact(fn_id):
            kind = pick(["fn", "impl_fn", "impl_fn", "impl_fn", "const"])
            parent_ids = maybe(impl_ids, 0.9), maybe(ref_ids, 0.9)
            return (
                fn_id,
                pick(CRATES),
                kind,
                pick(FUNCTION_NAMES),
                *parent_ids,
                pick(SINCE_VERSIONS),
            )

        def make_use_fact(use_seq):
            kind = maybe(KINDS, 0.9)
            target = kind and (self.path() if kind == "mod" else pick(self.paths))
            attributes = pick(
                [None, None, [], [None, "doc"], ["pre", "lude"], ["a_prelude"]]
            )
            flags = randrange(5) > 0, attributes, randrange(3) == 0
            return (
                use_seq,
                pick([*CRATES, "only_imports"]),
                pick(MODULES),
                *flags,
                kind,
                target,
            )

        def make_child_fact(child_seq):
            kind = pick(KINDS)
            target = self.path() if kind == "mod" else pick(self.paths)
            return self.path(), child_seq, randrange(5) > 0, kind, target

        return {
            "fn_facts": make_table(
                "fn_id crate item_kind name impl_id module_ref_id since",
                map(make_fn_fact, range(120)),
            ),
            "impl_facts": make_table(
                "impl_id trait_ref_id self_ref_id since",
                (
                    (n, maybe(ref_ids), maybe(ref_ids, 0.9), pick(SINCE_VERSIONS))
                    for n in impl_ids[:-2]
                ),
            ),
            "type_facts": make_table(
                "ref_id shape pos path since",
                (
                    (n, pick(shapes), pos, maybe(self.paths, 0.8), pick(SINCE_VERSIONS))
                    for n in ref_ids[:-4]
                    for pos in sample_positions(1, 1, 1, 3)
                ),
            ),
            "slot_facts": make_table(
                "fn_id kind pos ref_id",
                (
                    (n, kind, pos, maybe(ref_ids, 0.9))
                    for n in range(125)
                    for kind in ("arg", "return", "Arg")
                    for pos in sample_positions(0, 1, 2)
                ),
            ),
            "generic_facts": make_table(
                "scope_id scope pos name param_kind",
                (
                    (
                        n,
                        scope,
                        pos,
                        pick(["T", "A", "𝒰", ""]),
                        pick(["type", "const", "lifetime"]),
                    )
                    for n in range(40)
                    for scope in ("fn", "impl", "trait_arg")
                    for pos in sample_positions(0, 1, 3)
                ),
            ),
            "use_facts": make_table(
                "use_seq crate module_path is_public attr_values is_glob target_kind target_path",
                map(make_use_fact, range(160)),
            ),
            "child_facts": make_table(
                "parent_path child_seq is_public child_kind child_path",
                map(make_child_fact, range(120)),
            ),
        }
