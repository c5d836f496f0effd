"""Pure Python reference implementations used to verify the operators."""


def smallest_reachable(edges):
    """Map each node in ``edges`` to the smallest node in its connected component."""
    components = {}
    for src, dst in edges:
        if dst not in components.setdefault(src, {src}):
            merged = components[src] | components.get(dst, {dst})
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
