"""Stored ensemble members used by the built-in jobs."""

# The best single member, used as the baseline for comparisons and as the fallback for missing members.
BASELINE = FALLBACK = "mlp_ens"

# Members from different model families, and the two networks least similar to them.
DIVERSE = ("tree_a", "tree_b", "tree_c", "net_a", "net_b", "net_c")
DISTINCT = ("mlp_bs128", "mlp_ls008")
STACK_BASES = (*DIVERSE, *DISTINCT)

# Candidate additions to a stack of the DIVERSE members.
STACK_CANDIDATES = {
    "none": (),
    "mlp_ens": ("mlp_ens",),
    "mlp_bs128": ("mlp_bs128",),
    "mlp_ls008": ("mlp_ls008",),
    "mlp_bs128+mlp_ls008": DISTINCT,
}

MEMBER_REQUESTS = {"distinct": DISTINCT, "screen": ("mlp_bs128", "div_deep")}
SUBMITTED_MEMBER = "tree_c"
INSPECTED_MEMBERS = ("mlp_ens", "tree_b", "net_draft")

BLEND_WEIGHTS = {"mlp_ens": 0.65, "tree_a": 0.35}
BLEND_PAIR = tuple(BLEND_WEIGHTS)
BLEND_TRIPLE = (*BLEND_PAIR, "net_c")

# The same network trained with different random seeds, and variants of its architecture.
DIVERSITY_GROUPS = {
    "seeds": ("div_rep1", "div_rep2", "div_rep3", "div_rep4"),
    "configs": (
        "div_rep1",
        "div_wide",
        "div_deep",
        "div_narrow",
        "div_dropout",
        "div_smooth",
    ),
}
