SELECT save_location, replace(save_location, 'Local save in ', '') AS path FROM post_records
