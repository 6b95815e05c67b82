SELECT * FROM refresh_tag_master
