SELECT md5(branch_id) AS branch_id_sur, * FROM ${src_location} WHERE branch_id <> ''
