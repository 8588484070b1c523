-- The saved trees with one row per node.
SELECT model_name, tree_id, unnest(range(len(nodes)))::INT AS node, unnest(nodes, recursive := true)
FROM model_trees
