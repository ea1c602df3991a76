SELECT source_file, line_no, pca_1, pca_2 FROM proj
