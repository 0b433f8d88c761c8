from coursepulse.cli import main

raise SystemExit(main())
