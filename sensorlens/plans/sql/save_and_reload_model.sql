SELECT tree_id, node_id, feature, cut, size FROM model_nodes
