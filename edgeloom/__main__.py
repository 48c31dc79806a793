from edgeloom.cli import main

raise SystemExit(main())
