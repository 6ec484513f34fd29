'(.{8})(.{4}).(.{3}).(.{3})(.{12})', '\1-\2-3\3-8\4-\5'
